"""Exact search for member pairs that share more than N groups, without a full self-join on the group.

Nearly all pairs in a group co-occur only in that group, so enumerating them is wasted quadratic work.
Instead, each member uses one of two exact strategies, chosen by its size as in Deng, Tao and Li,
"Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018):

* Most are *list members*: their groups are collected into a sorted list, and each group receives the
  suffix that follows it. Two members with more than N common groups share N in their suffixes at the
  first of those, so each group resolves its pairs locally and no candidates are shuffled; see
  ``find_overlaps``.
* A member whose suffixes would be too large is a *probe member*: it is joined to the members of its
  groups row by row, and is never collected into a list.

Large groups are excluded from both strategies. They sort last in a list and receive no suffixes.
Members that share more than N groups still share one after excluding their N largest, and two after
excluding N - 1 (prefix filtering), so the largest are only looked up for existing candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from legwork.operators.joins import (
    broadcast_if_small,
    find_skewed_keys,
    get_shuffle_partitions,
    skew_join,
)
from legwork.operators.overlaps import find_overlaps
from legwork.operators.ranking import top_per_key
from legwork.scratch import checkpoint, materialize
from legwork.session import LARGE_GROUP_SIZE, HAND_SIZE

PAIR_COLUMNS = ["member1", "member2"]
# A member with more rows than this is always a probe member, regardless of the number of classes.
MAX_GROUP_LIST_SIZE = 4096


def find_frequent_pairs(
    df: DataFrame,
    member_column: str,
    group_column: str,
    more_than: int | Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the pairs ``member1 < member2`` that share more than ``more_than`` groups, with ``n_together``.

    Duplicate rows count once, and rows with a null member or group are ignored. With ``scope``, each
    value of those non-null columns is processed independently, and ``more_than`` may be a column
    that depends on them. ``df`` is read several times, so materialize it first if it is expensive
    to compute.
    """
    partial_counts = _find_cooccurrences(
        df, member_column, group_column, more_than, scope, name_groups=False
    )
    pairs = partial_counts.groupBy(*scope, "more_than", *PAIR_COLUMNS).agg(
        F.sum("n_groups").alias("n_together")
    )
    return pairs.filter(F.col("n_together") > F.col("more_than")).drop("more_than")


def find_shared_groups(
    df: DataFrame,
    member_column: str,
    group_column: str,
    more_than: int | Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row (scope, more_than, member1, member2, group) for each group that a frequent pair shares.

    Takes the same arguments as ``find_frequent_pairs``. Every pair above the threshold is returned with
    all its shared groups. Some pairs below it are included too, so aggregate by pair and then filter.
    """
    return _find_cooccurrences(
        df, member_column, group_column, more_than, scope, name_groups=True
    )


def count_shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``n_groups1``, ``n_groups2`` and ``n_together`` to the distinct ``pairs`` (member1, member2, ...).

    ``memberships`` holds non-null (member, group) rows and is read several times; duplicates count once.
    If both members have few groups, their group arrays are intersected. Otherwise the groups of the
    smaller member are semi-joined to those of the larger, so the cost of a pair is bounded by its
    smaller member even when the other has millions of groups.
    """
    memberships = memberships.toDF("member", "group")
    large_members, flagged = find_skewed_keys(memberships, ["member"]), pairs
    for side in "12":
        flagged = skew_join(
            flagged,
            large_members.toDF(f"member{side}", f"_large{side}"),
            f"member{side}",
            "left",
        )
    flagged = materialize(
        flagged.select(
            *pairs.columns, F.coalesce("_large1", "_large2").isNotNull().alias("_walks")
        )
    )
    join_pairs, array_pairs = (
        flagged.filter(condition).drop("_walks")
        for condition in ("_walks", "NOT _walks")
    )
    array_counts = _count_by_array_intersection(
        array_pairs, skew_join(memberships, large_members, "member", "left_anti")
    )
    if not (n_join_pairs := join_pairs.count()):
        return array_counts
    members = broadcast_if_small(
        join_pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("member")).distinct(),
        2 * n_join_pairs,
    )
    join_memberships = materialize(
        skew_join(memberships, members, "member", "left_semi").distinct()
    )
    return array_counts.union(_count_by_join(join_pairs, join_memberships))


def _count_by_array_intersection(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    group_lists = (
        memberships.repartition("member").groupBy("member").agg(F.collect_set("group"))
    )
    joined = pairs
    for side in "12":
        joined = skew_join(
            joined,
            group_lists.toDF(f"member{side}", f"_groups{side}"),
            f"member{side}",
            "left",
        )
    arrays = {
        "n_groups1": "_groups1",
        "n_groups2": "_groups2",
        "n_together": F.array_intersect("_groups1", "_groups2"),
    }
    sizes = [
        F.coalesce(F.array_size(groups), F.lit(0)).cast("bigint").alias(name)
        for name, groups in arrays.items()
    ]
    return joined.select(*pairs.columns, *sizes)


def _count_by_join(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    sized_pairs = with_probe_side(pairs, memberships.groupBy("member").count())
    probe_rows = skew_join(memberships, sized_pairs, "member")
    shared = skew_join(
        probe_rows,
        memberships.toDF("partner", "group"),
        ["partner", "group"],
        "left_semi",
    )
    return count_per_pair(sized_pairs.drop("member", "partner"), shared)


def with_probe_side(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return ``pairs``, materialized, with ``n_groups1`` and ``n_groups2`` from the (member, size) table ``sizes``.

    Also adds ``member``, the side with fewer groups (the probe side), and ``partner``, the other side.
    """
    sized_pairs = skew_join(
        pairs, sizes.toDF("member1", "n_groups1"), "member1", "left"
    )
    sized_pairs = skew_join(
        sized_pairs, sizes.toDF("member2", "n_groups2"), "member2", "left"
    )
    size_columns = ["n_groups1", "n_groups2"]
    first_is_probe = F.col("n_groups1") <= F.col("n_groups2")
    side_columns = {
        "member": F.when(first_is_probe, F.col("member1")).otherwise(F.col("member2")),
        "partner": F.when(first_is_probe, F.col("member2")).otherwise(F.col("member1")),
    }
    return materialize(
        sized_pairs.fillna(0, size_columns)
        .select(*pairs.columns, *size_columns)
        .withColumns(side_columns)
    )


def count_per_pair(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Add ``n_together`` to the distinct ``pairs``: the number of matching rows in ``shared``, which may be 0."""
    partial_counts = pairs.withColumn("n_together", F.lit(0)).union(
        shared.select(*pairs.columns, F.lit(1))
    )
    return partial_counts.groupBy(*pairs.columns).agg(
        F.sum("n_together").alias("n_together")
    )


def _find_cooccurrences(
    df: DataFrame,
    member_column: str,
    group_column: str,
    more_than: int | Column,
    scope: Sequence[str],
    name_groups: bool,
) -> DataFrame:
    """Return the rows of ``find_shared_groups``. Without ``name_groups``, a count ``n_groups`` replaces the group."""
    memberships = df.select(
        *scope,
        F.greatest(F.lit(more_than), F.lit(0)).cast("int").alias("more_than"),
        F.col(member_column).alias("member"),
        F.col(group_column).alias("group"),
    ).filter(F.isnotnull("member") & F.isnotnull("group"))
    scope = [*scope, "more_than"]
    group_type = memberships.schema["group"].dataType
    if isinstance(group_type, IntegralType):
        matches = _find_encoded_cooccurrences(memberships, scope, name_groups)
        return (
            matches.withColumn("group", F.col("group").cast(group_type))
            if name_groups
            else matches
        )

    renamed = memberships.withColumnRenamed("group", "_name")
    group_ids = materialize(
        renamed.select("_name")
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    matches = _find_encoded_cooccurrences(
        materialize(skew_join(renamed, group_ids, "_name").drop("_name")),
        scope,
        name_groups,
    )
    return (
        skew_join(matches, group_ids, "group").select(
            *scope, *PAIR_COLUMNS, F.col("_name").alias("group")
        )
        if name_groups
        else matches
    )


def _find_encoded_cooccurrences(
    memberships: DataFrame, scope: list[str], name_groups: bool
) -> DataFrame:
    member_key = [*scope, "member"]
    probe_members, large_groups = _find_probe_members_and_large_groups(
        memberships, scope
    )
    list_rows = (
        memberships
        if probe_members is None
        else skew_join(memberships, probe_members, member_key, "left_anti")
    )
    group_lists = checkpoint(_collect_group_lists(list_rows, large_groups, scope))
    matches = find_overlaps(group_lists, scope, name_groups)
    matches = matches.select(*scope, *_ordered_pair(), matches.columns[-1])
    if large_groups is not None:
        last_column = F.explode("common") if name_groups else F.size("common")
        matches = matches.union(
            _find_pairs_in_large_groups(group_lists, scope).select(
                *scope, *PAIR_COLUMNS, last_column
            )
        )
    if probe_members is not None:
        probe_rows = skew_join(memberships, probe_members, member_key, "left_semi")
        last_column = F.col("group") if name_groups else F.lit(1)
        matches = matches.union(
            _find_probe_pairs(probe_rows, group_lists, large_groups, scope).select(
                *scope, *PAIR_COLUMNS, last_column
            )
        )
    return matches


def _find_probe_members_and_large_groups(
    memberships: DataFrame, scope: list[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the probe members, and the large groups with their size as ``crowd``. Each is None if empty."""
    spark = memberships.sparkSession
    size = F.col("count")
    max_list_size = F.least(
        F.col("more_than").cast("bigint") * HAND_SIZE.value(spark),
        F.lit(MAX_GROUP_LIST_SIZE),
    )
    large_member_counts = (
        memberships.groupBy(*scope, "member").count().filter(size > max_list_size)
    )
    large_group_counts = (
        memberships.groupBy(*scope, "group")
        .count()
        .filter(size > LARGE_GROUP_SIZE.value(spark))
    )
    large_keys = checkpoint(
        large_member_counts.unionByName(large_group_counts, allowMissingColumns=True)
    )

    n_probe_members, n_large_groups = large_keys.agg(
        F.count("member"), F.count("group")
    ).first()
    probe_members = large_keys.filter(F.isnotnull("member")).select(*scope, "member")
    large_groups = large_keys.filter(F.isnotnull("group")).select(
        *scope, "group", size.alias("crowd")
    )
    return (
        broadcast_if_small(probe_members, n_probe_members) if n_probe_members else None,
        broadcast_if_small(large_groups, n_large_groups) if n_large_groups else None,
    )


def _collect_group_lists(
    memberships: DataFrame, large_groups: DataFrame | None, scope: list[str]
) -> DataFrame:
    """Collect each list member's ``groups``: ``n_ordinary`` ordinary groups sorted by id, then large groups by size."""
    if large_groups is None:
        groups = F.sort_array(F.collect_set("group"))
        n_ordinary = F.size(groups)
    else:
        memberships = skew_join(memberships, large_groups, [*scope, "group"], "left")
        sorted_groups = F.sort_array(F.collect_set(F.struct("crowd", "group")))
        groups = sorted_groups["group"]
        n_ordinary = F.size(F.filter(sorted_groups["crowd"], F.isnull))
    # A list member has few rows, so partial aggregation before the shuffle would cost more than it saves.
    group_lists = memberships.repartition("member").groupBy("member", *scope)
    group_lists = group_lists.agg(
        groups.alias("groups"), n_ordinary.alias("n_ordinary")
    )
    return group_lists.filter(F.size("groups") > F.col("more_than"))


def _find_pairs_in_large_groups(group_lists: DataFrame, scope: list[str]) -> DataFrame:
    """Return the pairs of list members that share over ``more_than`` large groups, with those groups as ``common``.

    The join key is a hash of two large groups, which avoids a self-join on any single large group.
    """
    n_large_groups = F.size("groups") - F.col("n_ordinary")
    large_groups = F.slice("groups", F.col("n_ordinary") + 1, n_large_groups).alias(
        "groups"
    )
    group_lists = materialize(
        group_lists.filter(n_large_groups > F.col("more_than")).select(
            *scope, "member", large_groups
        )
    )
    signatures = (
        group_lists.withColumn(
            "hand", F.slice("groups", 1, F.size("groups") - F.col("more_than") + 1)
        )
        .select("*", F.posexplode("hand").alias("index", "first"))
        .withColumn(
            "second", F.explode(F.slice("hand", F.col("index") + 2, F.size("hand")))
        )
        .select(*scope, F.xxhash64("first", "second").alias("signature"), "member")
        .repartition(get_shuffle_partitions(group_lists), *scope, "signature")
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it would broadcast the signatures.
    left, right = (
        signatures.hint("merge").toDF(*scope, "signature", name)
        for name in PAIR_COLUMNS
    )
    pairs = (
        left.join(right, [*scope, "signature"])
        .filter("member1 < member2")
        .select(*scope, *PAIR_COLUMNS)
        .distinct()
    )
    for side in "12":
        pairs = pairs.join(
            group_lists.toDF(*scope, f"member{side}", f"groups{side}"),
            [*scope, f"member{side}"],
        )
    pairs = pairs.select(
        *scope, *PAIR_COLUMNS, F.array_intersect("groups1", "groups2").alias("common")
    )
    return pairs.filter(F.size("common") > F.col("more_than"))


def _find_probe_pairs(
    probe_rows: DataFrame,
    group_lists: DataFrame,
    large_groups: DataFrame | None,
    scope: list[str],
) -> DataFrame:
    member_key = [*scope, "member"]
    group_key = [*scope, "group"]
    join_all_groups = large_groups is None or _is_large_group_join_cheap(
        skew_join(probe_rows, large_groups, group_key), group_lists
    )
    probe_rows = probe_rows.distinct()
    partner = F.col("member").alias("partner")
    list_partners = group_lists.select(
        *scope,
        F.explode("groups").alias("group"),
        partner,
        F.lit(False).alias("probes"),
    )
    partners = list_partners.union(probe_rows.select(*group_key, partner, F.lit(True)))

    def join_partners(memberships: DataFrame) -> DataFrame:
        # Two probe members match in both directions; deduplicate by keeping member < partner.
        keep_pair = ~F.col("probes") | (F.col("member") < F.col("partner"))
        return (
            skew_join(partners, memberships, group_key)
            .filter(keep_pair)
            .select(*member_key, "partner", "group")
        )

    if join_all_groups:
        return join_partners(probe_rows).select(*scope, *_ordered_pair(), "group")

    large_group_rows = skew_join(probe_rows, large_groups, group_key)
    largest_groups = top_per_key(
        large_group_rows, member_key, [F.desc("crowd"), "group"], F.col("more_than")
    )
    n_deferred = F.count("*").over(Window.partitionBy(*member_key))
    deferred = materialize(
        largest_groups.select(*member_key, "group", n_deferred.alias("n_set_aside"))
    )
    prefix_matches = join_partners(
        probe_rows.join(deferred, [*member_key, "group"], "left_anti")
    )
    partial_counts = skew_join(
        prefix_matches.groupBy(*member_key, "partner").count(), deferred, member_key
    )
    candidates = partial_counts.filter(
        F.col("count") + F.col("n_set_aside") > F.col("more_than")
    )
    deferred_matches = skew_join(
        candidates, partners, [*group_key, "partner"], "left_semi"
    ).select(*prefix_matches.columns)
    return prefix_matches.union(deferred_matches).select(
        *scope, *_ordered_pair(), "group"
    )


def _is_large_group_join_cheap(
    large_group_rows: DataFrame, group_lists: DataFrame
) -> bool:
    """Return whether the probe members' ``large_group_rows`` yield no more pairs than ``group_lists`` has entries.

    Deferring the large groups would shuffle all of those entries again.
    """
    cost_terms = (
        large_group_rows.distinct()
        .select("crowd")
        .union(group_lists.select(-F.size("groups")))
    )
    return (cost_terms.agg(F.sum("crowd")).first()[0] or 0) <= 0


def _ordered_pair() -> list[Column]:
    return [
        F.least("member", "partner").alias("member1"),
        F.greatest("member", "partner").alias("member2"),
    ]
