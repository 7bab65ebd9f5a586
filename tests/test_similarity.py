"""Tests for set equality, Jaccard similarity and string matching within edit distance 1."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from legwork.operators.similarity import (
    find_identical_sets,
    find_similar_sets,
    match_within_one_edit,
)
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def create_memberships_df(spark, groups_by_member):
    rows = [
        (member, group)
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    return create_df(spark, "member bigint, group bigint", rows)


def is_within_one_edit(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_identical_sets_excludes_strict_supersets(spark):
    groups_by_member = {
        1: [7, 8],
        2: [8, 7, 7, None],
        3: [7, 8, 9],
        4: [5],
        5: [5],
        None: [7, 8],
    }
    assert collect_sorted_rows(
        find_identical_sets(
            create_memberships_df(spark, groups_by_member), "member", "group", 2
        )
    ) == [(1, 1, 2, 2), (2, 1, 2, 2)]


def test_similar_sets_returns_exact_scores_without_false_matches_from_large_group(
    spark,
):
    background_df = spark.range(10, 20_000).select(
        "id", F.explode(F.array(F.lit(0), *[F.col("id") * 10 + n for n in range(3)]))
    )
    overlapping_df = create_memberships_df(
        spark,
        {
            1: [0, 1, 2, 3],
            2: [0, 1, 2, 3],
            3: [0, 1, 2, 3, 4],
            4: [0, 1, 2],
            5: [0, 1, 8, 9],
        },
    )
    matches_df = find_similar_sets(
        overlapping_df.union(background_df),
        "member",
        "group",
        min_jaccard=0.6,
        min_groups=4,
    )
    assert collect_sorted_rows(matches_df) == [
        (1, 2, 4, 1.0),
        (1, 3, 4, 0.8),
        (2, 3, 4, 0.8),
    ]


def test_match_within_one_edit_agrees_with_brute_force(spark):
    rng = random.Random(0)
    alphabet = "ab\U0001f600"
    rows = set()
    for length in [1, 2, 3, 11, 12, 13, 25, 400]:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            rows.add((rng.randrange(2), text))
            edit_index = rng.randint(0, len(text))
            text = (
                text[:edit_index]
                + rng.choice(["", *alphabet])
                + text[edit_index + rng.randrange(2) :]
            )
    expected = [
        (block, text, variant, int(text != variant))
        for (block, text), (other_block, variant) in product(rows, repeat=2)
        if block == other_block
        and text
        and variant
        and is_within_one_edit(text, variant)
    ]
    texts_df = create_df(spark, "block int, text string", [*rows, (0, None)])
    assert collect_sorted_rows(
        match_within_one_edit(texts_df, "text", ["block"])
    ) == sorted(expected)
