"""Rank and count each member's co-occurring partners without self-joining large groups; see ``crowds``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.cooccurrence import PAIR_COLUMNS, find_frequent_pairs
from legwork.operators.crowds import GroupSizeSplit
from legwork.operators.joins import skew_join
from legwork.operators.ranking import top_per_key
from legwork.scratch import materialize

GROUP_SIZE_GROWTH_FACTOR = 8


def find_top_partners(
    memberships: DataFrame, top: int, size_threshold: int | None = None
) -> DataFrame:
    """Return (member1, place, member2, n_together) for each member's ``top`` partners by shared group count.

    Ties are broken by the smaller id. ``memberships`` must be materialized, distinct (member, group) rows.

    Partners sharing two or more ordinary groups come from ``find_frequent_pairs``. Those sharing one differ only
    in their id and their large groups, so only the ``top + 1`` smallest ids per group and equivalence class are
    candidates. Those sharing none are ranked per class. Once a member has ``top`` partners of the first kind,
    only a partner that is also in a large group can displace one.
    """
    split = GroupSizeSplit(memberships, size_threshold)
    ordinary = split.ordinary
    frequent = _symmetrize_pairs(
        materialize(find_frequent_pairs(ordinary, "member", "group", 1))
    )
    top_frequent = materialize(_top_pairs_per_member(frequent, top))
    filled = top_frequent.filter(F.col("place") == top).select(
        F.col("member1").alias("member")
    )
    underfilled = skew_join(ordinary, filled, "member", "left_anti")
    candidates = [
        top_frequent.drop("place"),
        _join_on_group(
            underfilled, _smallest_members_per_key(ordinary, ["group"], top + 1)
        ).select(*PAIR_COLUMNS, F.lit(1)),
    ]
    if split.exist:
        for side in PAIR_COLUMNS:
            frequent = skew_join(
                frequent,
                split.classes.select(F.col("member").alias(side)),
                side,
                "left_semi",
            )
        candidates.append(frequent.select(*PAIR_COLUMNS, "n_together"))
        with_class = materialize(skew_join(ordinary, split.classes, "member"))
        candidates.append(
            _join_on_group(
                with_class,
                _smallest_members_per_key(with_class, ["group", "leader"], top + 1),
            ).select(*PAIR_COLUMNS, F.lit(1))
        )
        class_partners = skew_join(
            split.classes, _top_partners_in_large_groups(split, top), "leader"
        )
        candidates.append(class_partners.select("member", "member2", F.lit(0)))

    candidate_pairs = reduce(DataFrame.union, candidates).filter(
        F.col("member1") != F.col("member2")
    )
    partners = candidate_pairs.groupBy(*PAIR_COLUMNS).agg(
        F.max("n_together").alias("n_together")
    )
    if split.exist:
        partners = split.with_shared(materialize(partners)).withColumn(
            "n_together", F.expr("n_together + n_crowds")
        )
    return _top_pairs_per_member(partners, top).select(
        "member1", "place", "member2", "n_together"
    )


def compute_partner_stats(
    memberships: DataFrame, targets: DataFrame, more_than: int
) -> DataFrame:
    """Return (member, n_groups, n_met, n_regulars, n_accompanied) for the distinct ``member`` values of ``targets``.

    ``n_regulars`` counts frequent partners, which share more than ``more_than`` groups with the member.
    ``n_accompanied`` counts the member's groups that contain one. Large groups are aggregated by equivalence class.
    """
    split = GroupSizeSplit(memberships)
    target_groups = materialize(
        skew_join(split.ordinary, targets, "member", "left_semi")
    )
    cooccurrences = _join_on_group(target_groups, split.ordinary).filter(
        F.col("member1") != F.col("member2")
    )
    pair_counts = split.with_shared(
        materialize(cooccurrences.groupBy(*PAIR_COLUMNS).count())
    )
    is_frequent = F.col("count") + F.col("n_crowds") > more_than
    frequent = pair_counts.filter(is_frequent).select(*PAIR_COLUMNS)

    # Partners that qualify through large groups alone are counted with their equivalence class instead.
    counts = pair_counts.select(
        "member1",
        F.col("n_crowds") == 0,
        is_frequent & (F.col("n_crowds") <= more_than),
    )
    counts = counts.toDF("member", "met", "regular").selectExpr(
        "member", "bigint(met) met", "bigint(regular) regular"
    )
    shared_groups = skew_join(
        cooccurrences, frequent, PAIR_COLUMNS, "left_semi"
    ).select("member1", "group")
    if split.exist:
        target_large_groups = materialize(
            skew_join(split.crowded, targets, "member", "left_semi")
        )
        class_counts, class_shared_groups = _partner_stats_in_large_groups(
            split, targets, more_than
        )
        partner_groups = skew_join(
            frequent, split.crowded.toDF("member2", "group"), "member2"
        ).select("member1", "group")
        target_groups = target_groups.union(target_large_groups)
        counts = counts.union(class_counts)
        shared_groups = shared_groups.union(class_shared_groups).union(
            partner_groups.intersect(target_large_groups)
        )

    result = target_groups.groupBy("member").agg(F.count("*").alias("n_groups"))
    for stats in [
        counts.groupBy("member").agg(
            F.sum("met").alias("n_met"), F.sum("regular").alias("n_regulars")
        ),
        shared_groups.groupBy(F.col("member1").alias("member")).agg(
            F.count_distinct("group").alias("n_accompanied")
        ),
    ]:
        result = result.join(stats, "member", "left")
    return result.fillna(0)


def _top_partners_in_large_groups(split: GroupSizeSplit, top: int) -> DataFrame:
    """Return (leader, member2), pairing each class leader with itself and its ``top`` partners by shared large groups.

    Recurses on the ``top + 1`` smallest members of each equivalence class with a much higher group size threshold,
    so the few largest groups are never self-joined, however many smaller ones overlap them.
    """
    candidates = skew_join(
        split.crowded,
        _smallest_members_per_key(split.classes, ["leader"], top + 1),
        "member",
        "left_semi",
    )
    partners = find_top_partners(
        materialize(candidates), top, GROUP_SIZE_GROWTH_FACTOR * (split.crowd_size + 1)
    )
    return (
        split.classes.select("leader", F.col("leader").alias("member2"))
        .distinct()
        .union(partners.select(*PAIR_COLUMNS))
    )


def _partner_stats_in_large_groups(
    split: GroupSizeSplit, targets: DataFrame, more_than: int
) -> tuple[DataFrame, DataFrame]:
    """Return (member, met, regular) counts and the (member, group) rows with a frequent partner, for large groups only."""
    target_classes = materialize(
        skew_join(split.classes, targets, "member", "left_semi")
    )
    target_leaders = target_classes.select(F.col("leader").alias("member")).distinct()
    cooccurrences = _join_on_group(
        skew_join(split.of_leaders, target_leaders, "member", "left_semi"),
        split.of_leaders,
    )
    class_sizes = split.classes.select("member", "n_members").toDF(
        "member2", "n_members"
    )
    n_partners = F.col("n_members") - (F.col("member1") == F.col("member2")).cast("int")
    n_frequent = F.when(F.col("count") > more_than, n_partners).otherwise(0)
    class_pairs = skew_join(
        cooccurrences.groupBy(*PAIR_COLUMNS).count(), class_sizes, "member2"
    )
    class_pairs = materialize(
        class_pairs.withColumns({"n_others": n_partners, "n_regulars": n_frequent})
    )

    leader = F.col("member1").alias("leader")
    totals = class_pairs.groupBy(leader).agg(
        F.sum("n_others").alias("met"), F.sum("n_regulars").alias("regular")
    )
    frequent = skew_join(
        cooccurrences,
        class_pairs.filter(F.col("n_regulars") > 0),
        PAIR_COLUMNS,
        "left_semi",
    )
    shared_groups = frequent.select(leader, "group").distinct()
    return (
        skew_join(target_classes, totals, "leader").select("member", "met", "regular"),
        skew_join(target_classes, shared_groups, "leader").select("member", "group"),
    )


def _join_on_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two membership DataFrames into (member1, member2, group). One side should have few rows per group."""
    sides = [
        side.select("member", "group").toDF(name, "group")
        for side, name in zip([left, right], PAIR_COLUMNS)
    ]
    return skew_join(*sides, "group")


def _smallest_members_per_key(
    df: DataFrame, key: list[str], n_members: int
) -> DataFrame:
    return top_per_key(df, key, ["member"], n_members)


def _top_pairs_per_member(pairs: DataFrame, top: int) -> DataFrame:
    return top_per_key(pairs, ["member1"], [F.desc("n_together"), "member2"], top)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.stack(F.lit(2), *PAIR_COLUMNS, *reversed(PAIR_COLUMNS)).alias(*PAIR_COLUMNS),
        "n_together",
    )
