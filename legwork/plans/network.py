"""Graph analyses of the companion network, which links passengers whose shared flight count exceeds a threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators import graphs
from legwork.operators.cooccurrence import (
    PAIR_COLUMNS,
    count_shared_groups,
    find_frequent_pairs,
)
from legwork.plans.legs import (
    COMPANION_FLIGHT_THRESHOLD,
    ID_COLUMNS,
    rename_pair_columns,
    find_companions,
    filter_not_null,
    read_legs,
)
from legwork.sources.tables import read_table


def build_companion_edges(
    legs: DataFrame, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Build the symmetric edge list that ``operators.graphs`` expects, materialized for reuse across analyses."""
    return graphs.symmetrize_edges(find_companions(legs, more_than))


def find_pairs_with_common_companions(
    legs: DataFrame, more_than: int, min_common: int
) -> DataFrame:
    """Find pairs who are not companions themselves but have at least ``min_common`` companions in common.

    This reuses the pair report's co-occurrence logic, with each passenger's companions in place of flights.
    """
    edges = build_companion_edges(legs, more_than)
    candidate_pairs = find_frequent_pairs(
        edges, "node", "neighbour", min_common - 1
    ).withColumnRenamed("n_together", "n_common")
    non_adjacent_pairs = candidate_pairs.join(
        edges.select("node", "neighbour").toDF(*PAIR_COLUMNS), PAIR_COLUMNS, "left_anti"
    )
    pair_counts = count_shared_groups(
        non_adjacent_pairs, filter_not_null(legs, ID_COLUMNS).select(*ID_COLUMNS)
    )
    return rename_pair_columns(
        pair_counts.select(*PAIR_COLUMNS, "n_common", "n_together")
    )


def companion_groups(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Group passengers by connected component of the companion network."""
    edges = build_companion_edges(read_legs(spark, data_dir), more_than)
    return graphs.connected_components(edges).toDF(
        "passenger_id", "group_id", "group_size"
    )


def companion_rank(
    spark: SparkSession,
    data_dir: str,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
    n_iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score passengers by weighted PageRank in the companion network. The mean score is 1."""
    edges = build_companion_edges(read_legs(spark, data_dir), more_than)
    return graphs.compute_weighted_pagerank(edges, n_iterations, damping).toDF(
        "passenger_id", "n_companions", "score"
    )


def companion_hops(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Compute each passenger's hop distance to the nearest passenger on the watchlist."""
    watchlist = filter_not_null(
        read_table(spark, data_dir, "watched_passengers"), ["passenger_id"]
    ).select("passenger_id")
    edges = build_companion_edges(read_legs(spark, data_dir), more_than)
    return graphs.compute_hop_distances(edges, watchlist).toDF(
        "passenger_id", "hops", "nearest_watched_id"
    )


def companion_cores(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Compute each passenger's k-core number to identify dense subgraphs, such as crews and tour groups."""
    cores = graphs.core_numbers(
        build_companion_edges(read_legs(spark, data_dir), more_than)
    )
    return cores.withColumn("core", F.col("core").cast("int")).toDF(
        "passenger_id", "n_companions", "core_number"
    )


def companion_triangles(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Compute each passenger's triangle count and local clustering coefficient."""
    counts = graphs.count_triangles(
        build_companion_edges(read_legs(spark, data_dir), more_than)
    )
    max_triangles = F.col("degree") * (F.col("degree") - 1.0) / 2
    clustering = F.coalesce(F.try_divide("n_triangles", max_triangles), F.lit(0.0))
    return counts.withColumn("clustering", clustering).toDF(
        "passenger_id", "n_companions", "n_triangles", "clustering"
    )


def companion_communities(
    spark: SparkSession,
    data_dir: str,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
    min_gain: float = 0.0009,
) -> DataFrame:
    """Detect communities in the companion network, so that one hub account doesn't merge separate families and teams."""
    edges = build_companion_edges(read_legs(spark, data_dir), more_than)
    return graphs.communities(edges, min_gain).toDF(
        "passenger_id", "community_id", "community_size"
    )


def indirect_companions(
    spark: SparkSession,
    data_dir: str,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
    min_common: int = 2,
) -> DataFrame:
    """Find passengers who rarely or never fly together but have several companions in common."""
    return find_pairs_with_common_companions(
        read_legs(spark, data_dir), more_than, min_common
    )
