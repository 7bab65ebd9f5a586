"""Streaming leg counts. Running totals live in Spark's state store, so each batch processes only its own rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.dates import month_start
from legwork.operators.joins import broadcast_if_small, skew_join
from legwork.plans.legs import (
    ID_COLUMNS,
    filter_dated_legs,
    filter_not_null,
    deduplicate_profiles,
    read_legs,
)
from legwork.plans.reports import (
    DEFAULT_REPORT_SETTINGS,
    count_flights_per_passenger,
    rank_top_flyers,
)
from legwork.sources.stored import StoredTable
from legwork.sources.tables import read_table
from legwork.streaming.job import N_DELIVERIES, StreamJob, replay, sightings


class MonthlyCounts(StreamJob):
    """Maintains monthly counts of legs and distinct flights."""

    has_state = True

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.counts = StoredTable(
            spark,
            f"{self.folder}/counts",
            "month_start date, n_legs bigint, n_flights bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Update mode allows only one aggregation, so also count each leg under a null flight_id for the monthly total.
        flight_or_total = F.explode(F.array("flight_id", F.lit(None))).alias(
            "flight_id"
        )
        keys = filter_dated_legs(stream, ["flight_id"]).select(
            month_start("flight_day").alias("month_start"), flight_or_total
        )
        return sightings(keys, keys.columns, F.count("*").alias("n_legs"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_total = F.isnull("flight_id")
        is_new_flight = F.col("is_new") & ~is_total
        count_updates = batch_df.select(
            "month_start",
            F.when(is_total, F.col("n_legs")),
            is_new_flight.cast("bigint"),
        )
        grouped_by_month = (
            self.counts.read(as_of=batch_id - 1)
            .union(count_updates)
            .groupBy("month_start")
        )
        totals = grouped_by_month.agg(
            F.max("n_legs").alias("n_legs"), F.sum("n_flights").alias("n_flights")
        )
        self.counts.replace(totals, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class FrequentFlyers(StreamJob):
    """Publishes the ``top`` flyers with their names after each batch. Flyers without a profile leave a rank gap."""

    has_state = True

    def __init__(
        self,
        spark: SparkSession,
        passengers: DataFrame,
        output_dir: str | None = None,
        top: int = DEFAULT_REPORT_SETTINGS.top,
    ):
        super().__init__(spark, output_dir)
        self.passengers, self.top = passengers, top
        ranking_schema = "passenger_id bigint, place int, n_flights bigint"
        self.leaders = StoredTable(spark, f"{self.folder}/leaders", ranking_schema)
        published_schema = f"{ranking_schema}, first_name string, last_name string"
        self.published = StoredTable(
            spark, f"{self.folder}/published", published_schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_flights_per_passenger(filter_not_null(stream, ID_COLUMNS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so only the previous top flyers and passengers updated in this batch can qualify.
        candidates = batch_df.union(
            self.leaders.read(as_of=batch_id - 1).select(*batch_df.columns)
        )
        counts = candidates.groupBy("passenger_id").agg(
            F.max("n_flights").alias("n_flights")
        )
        self.leaders.replace(rank_top_flyers(counts, self.top), batch_id)
        top_flyers = broadcast_if_small(self.leaders.read(as_of=batch_id), self.top)
        profiles = deduplicate_profiles(
            skew_join(self.passengers, top_flyers, "passenger_id", "left_semi")
        )
        self.published.replace(profiles.join(top_flyers, "passenger_id"), batch_id)

    def result(self) -> DataFrame:
        return self.published.read()


def stream_flights_per_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_DELIVERIES,
) -> DataFrame:
    """Replay legs as a stream to maintain monthly counts of legs and distinct flights."""
    return replay(
        read_legs(spark, data_dir), MonthlyCounts(spark, output_dir), n_batches
    )


def stream_frequent_flyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_DELIVERIES,
    top: int = DEFAULT_REPORT_SETTINGS.top,
) -> DataFrame:
    """Replay legs as a stream to maintain a ranking of the most frequent flyers with their names."""
    job = FrequentFlyers(
        spark, read_table(spark, data_dir, "passengers"), output_dir, top
    )
    return replay(read_legs(spark, data_dir), job, n_batches)
