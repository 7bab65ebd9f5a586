"""Frequent itemset mining: sets of three or more members that co-occur in more than N groups.

Every pair in a frequent itemset is itself frequent, so the search starts from frequent pairs and never
scans a whole group. Each itemset is generated from its *anchor*, the member with the fewest frequent
partners. This keeps adjacency lists short and prevents a high-degree member from becoming the anchor.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.cooccurrence import PAIR_COLUMNS, find_shared_groups
from legwork.operators.graphs import symmetrize_edges, orient_edges_by_degree
from legwork.operators.joins import repartition_by_row_count, skew_join, salted_join
from legwork.scratch import materialize
from legwork.session import HOT_KEY_ROWS

_TRANSACTION_KEY = ["anchor", "piece", "company"]


def find_frequent_triples(
    df: DataFrame, member: str, group: str, more_than: int
) -> DataFrame:
    """Return (members, n_together) for each sorted triple that co-occurs in more than ``more_than`` groups."""
    pairs = _FrequentPairs(df, member, group, more_than)
    adjacency = materialize(
        pairs.upward.groupBy("anchor").agg(F.collect_list("partner").alias("above"))
    )
    # A triple needs two outgoing edges from its anchor, so skip anchors that have only one.
    candidates = adjacency.filter(F.size("above") > 1).select(
        "anchor", F.explode("above").alias("partner")
    )
    transactions = (
        pairs.companies(pairs.meetings(candidates))
        .filter(F.size("company") > 1)
        .groupBy(*_TRANSACTION_KEY)
    )
    exploded = materialize(transactions.agg(F.count("*").alias("n_groups"))).withColumn(
        "second", F.explode("company")
    )
    return (
        skew_join(exploded, adjacency.toDF("second", "above"), "second")
        .withColumn("third", F.explode(F.array_intersect("company", "above")))
        .groupBy("anchor", "second", "third")
        .agg(F.sum("n_groups").alias("n_together"))
        .filter(F.col("n_together") > more_than)
        .select(
            F.sort_array(F.array("anchor", "second", "third")).alias("members"),
            "n_together",
        )
    )


def find_maximal_itemsets(
    df: DataFrame, member: str, group: str, more_than: int
) -> DataFrame:
    """Return (members, n_together) for each maximal itemset of two or more members with support above ``more_than``.

    Growing itemsets one member at a time would enumerate all 2^k subsets of a k-itemset. A maximal itemset
    equals the intersection of any ``more_than + 1`` of its groups, so intersecting groups finds it in
    ``more_than`` iterations regardless of its size. A candidate is maximal unless another member appears
    in more than ``more_than`` of its groups, which is only possible for a frequent partner of its anchor.
    """
    pairs = _FrequentPairs(df, member, group, more_than)
    cooccurrences = materialize(pairs.meetings(pairs.upward))
    # Deduplicate identical transactions, using the smallest group id as the transaction id.
    window = Window.partitionBy(*_TRANSACTION_KEY)
    stats = {
        "company_id": F.min("group").over(window),
        "n_groups": F.count("*").over(window),
    }
    details = F.when(
        F.col("group") == F.col("company_id"), F.struct("company", "n_groups")
    ).alias("details")
    labelled = materialize(
        pairs.companies(cooccurrences)
        .withColumns(stats)
        .select("anchor", "group", "company_id", details)
    )
    transactions = materialize(
        labelled.filter(F.isnotnull("details")).select(
            "anchor", "company_id", "details.*"
        )
    )
    itemsets = _find_frequent_intersections(transactions, more_than)
    itemsets = materialize(
        itemsets.withColumn("set_no", F.monotonically_increasing_id())
    )

    supporting = salted_join(itemsets, transactions, "anchor").filter(
        _is_subset("common", "company")
    )
    supporting = materialize(
        supporting.select("set_no", "anchor", "company_id", "n_groups")
    )
    incoming = cooccurrences.toDF("partner", "anchor", "group").join(
        F.broadcast(pairs.hubs()), "anchor", "left_anti"
    )
    incoming_counts = (
        skew_join(incoming, labelled, ["anchor", "group"])
        .groupBy("anchor", "company_id", "partner")
        .count()
    )
    partner_counts = incoming_counts.union(
        transactions.select("anchor", "company_id", F.explode("company"), "n_groups")
    )
    by_partner = salted_join(
        supporting, materialize(partner_counts), ["anchor", "company_id"]
    ).groupBy("set_no", "partner")
    frequent_counts = (
        by_partner.agg(F.sum("count").alias("n_along"))
        .filter(F.col("n_along") > more_than)
        .groupBy("set_no")
        .count()
    )

    maximal = itemsets.join(frequent_counts, "set_no").filter(
        F.col("count") == F.size("common")
    )
    with_support = maximal.join(
        supporting.groupBy("set_no").agg(F.sum("n_groups").alias("n_together")),
        "set_no",
    )
    return with_support.select(
        F.sort_array(F.array_append("common", F.col("anchor"))).alias("members"),
        "n_together",
    )


class _FrequentPairs:
    """Frequent pairs and their shared groups. ``upward`` holds one directed (anchor, partner) edge per pair."""

    def __init__(self, df: DataFrame, member: str, group: str, more_than: int):
        self._shared = materialize(
            find_shared_groups(df, member, group, more_than).select(
                *PAIR_COLUMNS, "group"
            )
        )
        edges = symmetrize_edges(
            self._shared.groupBy(*PAIR_COLUMNS)
            .count()
            .filter(F.col("count") > more_than)
        )
        self.upward = materialize(
            orient_edges_by_degree(edges).toDF("anchor", "partner")
        )
        n_buckets = F.ceil(
            F.sum("weight") / max(HOT_KEY_ROWS.value(df.sparkSession), 1)
        ).alias("n_pieces")
        self._busy = materialize(
            edges.groupBy(F.col("node").alias("anchor"))
            .agg(n_buckets)
            .filter("n_pieces > 1")
        )

    def hubs(self) -> DataFrame:
        """Return the few hot-key members that have no outgoing edge, keyed by ``anchor``."""
        return self._busy.join(
            self.upward.join(F.broadcast(self._busy), "anchor", "left_semi"),
            "anchor",
            "left_anti",
        )

    def meetings(self, edges: DataFrame) -> DataFrame:
        """Return (anchor, partner, group) for each group shared by a pair in ``edges``, a subset of ``upward``."""
        edge_cols = edges.columns
        pairs = edges.withColumns(
            {"member1": F.least(*edge_cols), "member2": F.greatest(*edge_cols)}
        )
        return skew_join(self._shared, pairs, PAIR_COLUMNS).select(*edge_cols, "group")

    def companies(self, cooccurrences: DataFrame) -> DataFrame:
        """Return (anchor, piece, group, company) transactions; ``company`` is the anchor's sorted partners in the group.

        Skewed anchors are salted by group into buckets (``piece``). Further grouping within a bucket needs no shuffle.
        """
        salt = F.coalesce(F.pmod(F.xxhash64("group"), "n_pieces"), F.lit(0)).alias(
            "piece"
        )
        salted = cooccurrences.join(F.broadcast(self._busy), "anchor", "left").select(
            *cooccurrences.columns, salt
        )
        partitioned = repartition_by_row_count(
            salted, ["anchor", "piece"], self._shared.count()
        )
        partners = F.sort_array(F.collect_list("partner")).alias("company")
        return partitioned.groupBy("anchor", "piece", "group").agg(partners)


def _find_frequent_intersections(transactions: DataFrame, more_than: int) -> DataFrame:
    """Return the distinct (anchor, common) intersections of an anchor's transactions with support above ``more_than``."""
    frontier = transactions.selectExpr(
        "anchor", "company AS common", "n_groups AS support", "company_id AS last"
    )
    is_frequent = F.col("support") > more_than
    levels = [frontier]
    for _ in range(more_than):
        # Add transactions in ascending id order to avoid double counting. When several paths reach the
        # same state, keep the smallest last id, since it allows every extension that the others do.
        extended = (
            salted_join(frontier.filter(~is_frequent), transactions, "anchor")
            .filter(F.col("company_id") > F.col("last"))
            .withColumn("common", F.array_intersect("common", "company"))
            .withColumn(
                "support",
                F.least(F.col("support") + F.col("n_groups"), F.lit(more_than + 1)),
            )
            .filter(F.size("common") > 0)
        )
        frontier = materialize(
            extended.groupBy("anchor", "common", "support").agg(
                F.min("company_id").alias("last")
            )
        )
        levels.append(frontier)
    return (
        reduce(DataFrame.union, levels)
        .filter(is_frequent)
        .select("anchor", "common")
        .distinct()
    )


def _is_subset(subset_col: str, superset_col: str) -> Column:
    return F.size(F.array_except(subset_col, superset_col)) == 0
