"""Find members with identical or similar group sets, and strings within an edit distance of one."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.cooccurrence import (
    PAIR_COLUMNS,
    count_shared_groups,
    find_frequent_pairs,
)
from legwork.operators.crowds import (
    FINGERPRINT_COLUMNS,
    GroupSizeSplit,
    filter_by_members,
    compute_set_fingerprints,
)
from legwork.operators.joins import repartition_by_row_count, skew_join
from legwork.scratch import materialize

N_SEGMENTS = 12
SEGMENTS_PER_SECTION = 3


def find_identical_sets(
    df: DataFrame, member_col: str, group_col: str, min_groups: int
) -> DataFrame:
    """Return (member, leader, n_members, n_groups) for members whose group set equals another member's.

    Sets are matched on an additive 128-bit fingerprint, so they never need to be collected. Each match
    is then verified against the full set of its ``leader``, the smallest member with that fingerprint.
    """
    memberships = _materialize_memberships(df, member_col, group_col)
    fingerprints = compute_set_fingerprints(memberships).filter(
        F.col("n_groups") >= min_groups
    )
    classes = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("member").alias("member1"), F.count("*").alias("n_members")
    )
    matched = skew_join(
        fingerprints, classes.filter(F.col("n_members") > 1), FINGERPRINT_COLUMNS
    )
    pairs = matched.select("member1", F.col("member").alias("member2"), "n_members")
    n_groups = F.when(
        F.col("n_together") == F.col("n_groups2"), F.col("n_together")
    ).otherwise(F.raise_error("two different sets have the same 128-bit fingerprint"))
    return count_shared_groups(pairs, memberships).select(
        F.col("member2").alias("member"),
        F.col("member1").alias("leader"),
        "n_members",
        n_groups.alias("n_groups"),
    )


def find_similar_sets(
    df: DataFrame, member_col: str, group_col: str, min_jaccard: float, min_groups: int
) -> DataFrame:
    """Return (member1, member2, n_together, jaccard) for all pairs with a similarity of at least ``min_jaccard``.

    Only members with at least ``min_groups`` groups are compared. Pairs sharing two or more regular-sized
    groups come from ``find_frequent_pairs``, which never enumerates pairs that share just one. Any other
    similar pair overlaps through large groups; see ``_find_large_group_candidates``. A pair's overlap is
    recounted in full only if both members are in enough large groups to reach the threshold.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    memberships = _materialize_memberships(df, member_col, group_col)
    set_sizes = materialize(
        memberships.groupBy("member").count().filter(F.col("count") >= min_groups)
    )
    size_split = GroupSizeSplit(memberships)
    min_overlap = math.ceil(round(min_jaccard * min_groups, 9))
    overlap_threshold = max(min_overlap - 1, 1)
    large_group_counts = size_split.crowded.groupBy("member").agg(
        F.count("*").alias("n_crowds")
    )
    member_stats = (
        set_sizes.toDF("member", "n_groups")
        .join(large_group_counts, "member", "left")
        .fillna(0, ["n_crowds"])
    )

    pairs = find_frequent_pairs(
        size_split.ordinary, "member", "group", overlap_threshold
    )
    if size_split.exist and overlap_threshold > 1:
        # Only members of large groups can qualify with fewer regular-sized groups in common.
        low_overlap_pairs = find_frequent_pairs(
            filter_by_members(size_split.ordinary, size_split.crowded),
            "member",
            "group",
            1,
        )
        pairs = pairs.union(
            low_overlap_pairs.filter(F.col("n_together") <= overlap_threshold)
        )
    for side in "12":
        pairs = skew_join(
            pairs,
            member_stats.toDF(f"member{side}", f"n_groups{side}", f"n_crowds{side}"),
            f"member{side}",
        )
    if size_split.exist or min_overlap < 2:
        max_shared_large_groups = F.least("n_crowds1", "n_crowds2")
        pairs = materialize(
            pairs.filter(
                _jaccard(F.col("n_together") + max_shared_large_groups) >= min_jaccard
            )
        )
        candidates = (
            pairs.filter(max_shared_large_groups > 0)
            .select(*PAIR_COLUMNS)
            .union(_find_large_group_candidates(size_split, member_stats, min_jaccard))
        )
        confirmed_pairs = pairs.filter(max_shared_large_groups == 0).drop(
            "n_crowds1", "n_crowds2"
        )
        candidates = materialize(
            candidates.subtract(confirmed_pairs.select(*PAIR_COLUMNS))
        )
        candidate_members = candidates.select(
            F.explode(F.array(*PAIR_COLUMNS)).alias("member")
        )
        pairs = confirmed_pairs.unionByName(
            count_shared_groups(
                candidates, filter_by_members(memberships, candidate_members)
            )
        )
    scored = pairs.select(
        *PAIR_COLUMNS, "n_together", _jaccard(F.col("n_together")).alias("jaccard")
    )
    return scored.filter(F.col("jaccard") >= min_jaccard)


def _find_large_group_candidates(
    size_split: GroupSizeSplit, member_stats: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return a superset of the similar pairs that share at most one regular-sized group.

    With groups sorted by size, such a pair can share only its first common group and the large groups
    after it. The ``reach`` column holds this upper bound for each member and group. The prefix, length
    and positional filters of Xiao, Wang, Lin and Yu (2008) are applied to each distinct combination of
    set size and ``reach`` within a group, before any member pairs are generated.
    """
    largest_first = Window.partitionBy("member").orderBy(F.desc("crowd"), "group")
    member_stats = materialize(
        member_stats.filter((F.col("n_crowds") + 1) / F.col("n_groups") >= min_jaccard)
    )
    large_group_memberships = skew_join(
        skew_join(size_split.crowded, member_stats, "member"), size_split.sizes, "group"
    )
    memberships = skew_join(size_split.ordinary, member_stats, "member").select(
        "group", "n_groups", F.col("n_crowds") + 1, "member"
    )
    memberships = memberships.union(
        large_group_memberships.select(
            "group", "n_groups", F.row_number().over(largest_first), "member"
        )
    )
    memberships = materialize(memberships.toDF("group", "n_groups", "reach", "member"))

    left_keys, right_keys = (
        ["group", f"n_groups{side}", f"reach{side}"] for side in "12"
    )
    buckets = memberships.drop("member").distinct()
    bucket_pairs = skew_join(
        buckets.toDF(*left_keys), buckets.toDF(*right_keys), "group"
    )
    bucket_pairs = bucket_pairs.filter(
        _jaccard(F.least("reach1", "reach2")) >= min_jaccard
    )
    left_candidates = skew_join(
        memberships.toDF(*left_keys, "member1"), bucket_pairs, left_keys
    )
    pairs = skew_join(
        left_candidates, memberships.toDF(*right_keys, "member2"), right_keys
    )
    return pairs.filter(F.col("member1") < F.col("member2")).select(*PAIR_COLUMNS)


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("n_groups1") + F.col("n_groups2") - overlap)


def match_within_one_edit(
    df: DataFrame, text_col: str, blocking_cols: Sequence[str] = ()
) -> DataFrame:
    """Match non-empty strings that share a blocking key and have an edit distance of 0 or 1.

    Returns (*blocking_cols, text_col, variant, distance), with each match in both directions.

    The shorter string is split into segments, and a single edit changes only one of them. Candidates are
    therefore matched on a hash of the prefix and suffix around each segment. This takes a bounded number
    of rows per string of any length, and strings that share only a block or a prefix are never compared.

    Each string is shuffled only once per section of adjacent segments, keyed on the prefix and suffix
    around that section. This puts all of its candidates for the section in the same partition.
    """
    texts = materialize(
        df.select(*blocking_cols, text_col).filter(F.col(text_col) != "").distinct()
    )
    length = F.length(text_col)
    shorter_length = F.col("shorter")
    first_segment = F.col("first_stretch")
    segment = F.col("stretch")
    n_segments = F.least(shorter_length, F.lit(N_SEGMENTS))
    section_end = F.least(first_segment + SEGMENTS_PER_SECTION, n_segments)

    def build_match_key(start: Column, stop: Column) -> list[Column | str]:
        prefix = F.left(text_col, (start * shorter_length / n_segments).cast("int"))
        suffix = F.right(
            text_col, shorter_length - (stop * shorter_length / n_segments).cast("int")
        )
        return [*blocking_cols, shorter_length, start, prefix, suffix]

    sections = (
        texts.dropna()
        .withColumn("shorter", F.explode(F.array(length, length - 1)))
        .filter(shorter_length > 0)
        .withColumn(
            "first_stretch",
            F.explode(
                F.sequence(F.lit(0), n_segments - 1, F.lit(SEGMENTS_PER_SECTION))
            ),
        )
        .withColumn("section", F.hash(*build_match_key(first_segment, section_end)))
    )
    patterns = (
        repartition_by_row_count(sections, ["section"], 2 * N_SEGMENTS * texts.count())
        .withColumn("stretch", F.explode(F.sequence(first_segment, section_end - 1)))
        .withColumn("pattern", F.xxhash64(*build_match_key(segment, segment + 1)))
    )
    candidate_variants = F.collect_list(
        F.when(shorter_length == length, F.col(text_col))
    )
    one_edit_pairs = (
        patterns.withColumn(
            "variants",
            candidate_variants.over(
                Window.partitionBy("pattern", "section", *blocking_cols)
            ),
        )
        .withColumn("variant", F.explode("variants"))
        .filter(F.col(text_col) != F.col("variant"))
        .filter(F.levenshtein(text_col, "variant", 1) == 1)
        .select(
            *blocking_cols,
            F.least(text_col, "variant").alias("low"),
            F.greatest(text_col, "variant").alias("high"),
        )
        .distinct()
    )
    both_directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        text_col, "variant"
    )
    fuzzy_matches = one_edit_pairs.select(
        *blocking_cols, both_directions, F.lit(1).alias("distance")
    )
    return fuzzy_matches.union(
        texts.select(*blocking_cols, text_col, text_col, F.lit(0))
    )


def _materialize_memberships(
    df: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    return materialize(
        df.select(F.col(member_col).alias("member"), F.col(group_col).alias("group"))
        .dropna()
        .distinct()
    )
