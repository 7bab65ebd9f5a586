"""Test that passage detection covers all repeated windows, reports only valid passages, and matches brute force."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.llm.chaining import Match, build_collinear_chains, edit_distance
from legwork.llm.passages import PassageConfig, remove_passages, find_duplicate_passages
from legwork.llm.queries import fuzzy_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    ascii_lower,
    random_words,
    read_stored_rows,
    tokenize_words,
)
from tests.support import counting_rows, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

PASSAGE_COLUMNS = [
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
    "n_edits",
]


def reference_edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    right = np.array(right, object)
    row = offsets
    for word in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def assert_passages_complete_and_valid(passages_df, rows, min_words):
    words = {doc_id: tokenize_words(ascii_lower(text)) for doc_id, text in sorted(rows)}
    reported = defaultdict(set)
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        n_edits,
    ) in passages_df.select(PASSAGE_COLUMNS).collect():
        assert (
            source_id < doc_id
            and min_words <= end - start
            and end <= len(words[doc_id])
        )
        distance = reference_edit_distance(
            words[doc_id][start:end], words[source_id][source_start:source_end]
        )
        assert distance <= n_edits <= (end - start) / 5
        reported[doc_id].update(range(start, end))

    first_doc_by_window, n_repeated = {}, 0
    for doc_id, doc_words in words.items():
        for pos in range(len(doc_words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(doc_words[pos : pos + min_words]), doc_id
                )
                != doc_id
            ):
                assert reported[doc_id].issuperset(range(pos, pos + min_words)), (
                    doc_id,
                    pos,
                )
                n_repeated += 1
    assert n_repeated


def changed(words, places):
    # Apply synthetic substitutions at the given positions.
    return [
        f"changed{pos}" if pos in places else word for pos, word in enumerate(words)
    ]


def with_random_edits(words, n_edits, rng):
    # Apply synthetic substitutions, deletions and insertions.
    words = list(words)
    for pos in sorted(rng.sample(range(4, len(words) - 4), n_edits), reverse=True):
        new_word = f"new{rng.random()}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [new_word, words[pos]]])
    return words


def brute_force_passage_words(text, source):
    """Return word positions in passages of 50+ words with identity >= 0.8 and an exact 4-word match at each end."""
    seed_index = defaultdict(list)
    for pos in range(len(source) - 3):
        seed_index[tuple(source[pos : pos + 4])].append(pos)
    seeds = {
        pos: seed_index[tuple(text[pos : pos + 4])] for pos in range(len(text) - 3)
    }
    covered = set()
    for start, source_start in [
        (pos, source_pos) for pos in range(len(text) - 49) for source_pos in seeds[pos]
    ]:
        source_suffix = np.array(source[source_start:], object)
        row = offsets = np.arange(len(source_suffix) + 1)
        for end in range(start + 1, len(text) + 1):
            row = np.append(
                row[0] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (source_suffix != text[end - 1])),
            )
            row = np.minimum.accumulate(row - offsets) + offsets
            lengths = [
                pos + 4 - source_start
                for pos in seeds.get(end - 4, [])
                if pos >= source_start
            ]
            if end - start >= 50 and any(
                5 * row[length] <= end - start for length in lengths
            ):
                covered.update(range(start, end))
    return covered


def assert_covers_brute_force(spark, groups):
    texts = {
        100 * group_id + i: text
        for group_id, group in enumerate(groups)
        for i, text in enumerate(group)
    }
    passages_df = find_duplicate_passages(
        create_documents_df(
            spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()], 3
        )
    )
    reported = defaultdict(set)
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        n_edits,
    ) in passages_df.select(PASSAGE_COLUMNS).collect():
        distance = reference_edit_distance(
            texts[doc_id][start:end], texts[source_id][source_start:source_end]
        )
        assert (
            source_id < doc_id
            and end - start >= 50
            and distance <= n_edits <= (end - start) / 5
        )
        reported[doc_id].update(range(start, end))
    n_docs_with_passages = 0
    for doc_id, text in texts.items():
        earlier_texts = groups[doc_id // 100][: doc_id % 100]
        expected = set().union(
            *(brute_force_passage_words(text, source) for source in earlier_texts)
        )
        assert reported[doc_id] >= expected, doc_id
        n_docs_with_passages += bool(expected)
    assert n_docs_with_passages >= len(groups) / 2


def test_finds_passages_in_sample_corpus(spark, small_tables):
    rows = read_stored_rows(small_tables, "documents", "doc_id", "text")
    assert_passages_complete_and_valid(fuzzy_passages(spark, small_tables), rows, 50)


@pytest.mark.parametrize(
    "rules", [PassageConfig(), PassageConfig(min_words=12, seed_words=3, flank_words=4)]
)
def test_finds_passages_in_overlapping_fragments_and_repetitive_text(spark, rules):
    rng = random.Random(0)
    word_pool = random_words("stock", 12 * rules.min_words)
    rows = []
    for doc_id in range(150):
        words = []
        for part in range(rng.randint(1, 4)):
            start = rng.randrange(len(word_pool))
            length = rng.randint(rules.min_words // 2, rules.min_words * 3 // 2)
            repeated_words = word_pool[: rng.randint(1, 5)] * length
            words += rng.choice(
                [word_pool[start : start + length]] * 3
                + [repeated_words, random_words((doc_id, part), 5)]
            )
        rows.append((doc_id, " ".join(words)))
    assert_passages_complete_and_valid(
        find_duplicate_passages(create_documents_df(spark, rows, 3), rules),
        rows,
        rules.min_words,
    )


def test_passages_span_edits_and_have_exact_boundaries(spark):
    passage = random_words("passage", 120)
    other = random_words("other", 99)
    edited = [
        *passage[:25],
        "changed",
        *passage[26:50],
        *passage[52:80],
        "two",
        "more",
        *passage[80:],
    ]
    texts = [
        [*random_words(0, 10), *passage, *random_words(1, 70), *other],
        [*random_words(2, 30), *map(str.upper, edited), *random_words(3, 30)],
        [*random_words(4, 5), *other[:49], *random_words(5, 5)],
        [*random_words(6, 5), *other[49:]],
        [*other[:60], *passage[:60]],
        random_words(7, 60) * 2,
    ]
    passages_df = find_duplicate_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_rows(passages_df.select(PASSAGE_COLUMNS)) == [
        (1, 30, 150, 0, 10, 130, 5),
        (3, 5, 55, 0, 249, 299, 0),
        (4, 0, 60, 0, 200, 260, 0),
        (4, 60, 120, 0, 10, 70, 0),
    ]


def test_finds_passage_when_all_seeds_first_occur_in_shorter_fragments(spark):
    passage = random_words("passage", 52)
    texts = [passage[:48], passage[4:], passage, passage]
    passages_df = find_duplicate_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_rows(passages_df.select(PASSAGE_COLUMNS)) == [
        (3, 0, 52, 2, 0, 52, 0)
    ]


def test_alignment_extends_regardless_of_anchor_distance(spark):
    edits = [range(60, 253, 8), range(7, 200, 8), range(60, 200, 8), range(20, 253, 8)]
    passages = [random_words(seed, 260) for seed in range(4)]
    texts = list(map(" ".join, [*passages, *map(changed, passages, edits)]))
    docs_df = create_documents_df(spark, enumerate(texts))
    passages_df = find_duplicate_passages(docs_df)
    assert collect_sorted_rows(passages_df.select(PASSAGE_COLUMNS)) == [
        (4 + i, 0, 260, i, 0, 260, len(edits[i])) for i in range(4)
    ]
    assert collect_sorted_rows(
        remove_passages(docs_df, passages_df).select("doc_id", "text")
    ) == list(enumerate(texts[:4] + [""] * 4))


def test_finds_synthetic_passages_down_to_min_identity(spark):
    rng, groups = random.Random(0), []
    for period in [5, 6, 7, 8, 10, 20] * 5:
        passage = random_words(len(groups), period * (60 // period) + 4)
        groups.append([passage, changed(passage, range(4, len(passage) - 4, period))])
    for identity in [0.8, 0.85, 0.9, 0.95] * 25:
        passage = random_words(len(groups), rng.randint(55, 90))
        edited = with_random_edits(passage, int(len(passage) * (1 - identity)), rng)
        groups.append(
            [
                [*random_words(rng.random(), rng.randrange(9)), *text]
                for text in (passage, edited)
            ]
        )
    assert_covers_brute_force(spark, groups)


def test_finds_edited_copy_when_all_seeds_first_occur_in_shorter_fragments(spark):
    passage = random_words("passage", 52)
    texts = [passage[:48], passage[4:], passage, changed(passage, [26])]
    passages_df = find_duplicate_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_rows(passages_df.select(PASSAGE_COLUMNS)) == [
        (3, 0, 52, 2, 0, 52, 1)
    ]


def test_finds_successively_edited_copies_preceded_by_many_fragments(spark):
    rng, groups = random.Random(0), []
    for seed in range(12):
        passage = random_words(seed, 64)
        group = [*(passage[pos : pos + 44] for pos in range(0, 21, 4)), passage]
        for _ in range(4):
            group.append(with_random_edits(group[-1], rng.randint(1, 10), rng))
        groups.append(group)
    assert_covers_brute_force(spark, groups)


def test_common_passage_yields_one_row_per_duplicate(spark):
    text = F.concat_ws(" ", "id", F.lit(" ".join(random_words("passage", 55))), "id")
    docs_df = spark.range(6000, numPartitions=3).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    passages_df = find_duplicate_passages(docs_df)
    assert collect_sorted_rows(passages_df.groupBy(PASSAGE_COLUMNS[1:]).count()) == [
        (1, 56, 0, 1, 56, 0, 5999)
    ]


def test_shuffle_scales_linearly_with_documents_sharing_boilerplate(spark, tmp_path):
    header = random_words("header", 20)
    footer = random_words("footer", 60)
    shuffle_counts = []
    for n_docs in 200, 800:
        texts = [
            [*header, *(f"own{doc_id}.{pos}" for pos in range(40)), *footer]
            for doc_id in range(n_docs)
        ]
        # The edits break every seed in this copy's body, so only the header and footer can match its source.
        texts.append(changed(texts[150], [*range(20, 60, 4), 59]))
        with counting_rows(spark, tmp_path) as counts:
            actual = collect_sorted_rows(
                find_duplicate_passages(
                    create_documents_df(spark, enumerate(map(" ".join, texts)))
                ).select(PASSAGE_COLUMNS)
            )
        footer_rows = [(doc_id, 60, 120, 0, 60, 120, 0) for doc_id in range(1, n_docs)]
        assert actual == sort_rows([*footer_rows, (n_docs, 0, 120, 150, 0, 120, 11)])
        shuffle_counts.append(counts["shuffled"])
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


def test_detection_and_removal_handle_edge_case_rows(spark):
    passage = " ".join(random_words("passage", 50))
    duplicate_rows = [
        (20, passage),
        (21, f" Before\n{passage}\tafter. "),
        (21, passage),
        (21, passage),
        (None, passage),
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows)
    passages_df = find_duplicate_passages(docs_df).cache()
    assert collect_sorted_rows(passages_df.select(PASSAGE_COLUMNS)) == [
        (21, 0, 50, 20, 0, 50, 0),
        (21, 1, 51, 20, 0, 50, 0),
    ]
    deduplicated_df = remove_passages(docs_df, passages_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (20, passage),
        (21, " Before\nafter. "),
        (21, ""),
        (21, ""),
        (None, passage),
    ]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS + expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_input_yields_no_passages(spark, rows):
    assert (
        collect_sorted_rows(find_duplicate_passages(create_documents_df(spark, rows)))
        == []
    )


def test_first_chain_has_optimal_score():
    def gap_penalty(left, right):
        distances = right.start - left.end, right.source_start - left.source_end
        return sum(distances) / 4 if min(distances) >= 0 else float("inf")

    for seed in range(300):
        rng = random.Random(seed)
        anchor_specs = [
            (rng.randrange(80), rng.randrange(80), rng.randint(1, 12))
            for _ in range(rng.randint(1, 25))
        ]
        anchors = sorted(
            {Match(x, x + length, y, y + length) for x, y, length in anchor_specs}
        )
        best_scores = {}
        for anchor in anchors:
            best_scores[anchor] = (
                anchor.end
                - anchor.start
                + max(
                    [
                        0,
                        *(
                            best_scores[prev] - gap_penalty(prev, anchor)
                            for prev in best_scores
                        ),
                    ]
                )
            )
        chains = build_collinear_chains(anchors, gap_cost=0.25)
        assert sorted(anchor for chain in chains for anchor in chain) == anchors
        score = sum(match.end - match.start for match in chains[0]) - sum(
            gap_penalty(*pair) for pair in pairwise(chains[0])
        )
        assert score == max(best_scores.values())


def test_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(2000):
        left, right = (rng.choices("abc", k=rng.randrange(10)) for _ in range(2))
        distance = reference_edit_distance(left, right)
        assert edit_distance(left, right, limit=5) == (
            distance if distance <= 5 else None
        )
