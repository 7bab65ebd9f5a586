"""Tests that texts sharing frequent seeds are aligned without all-pairs comparison or missed duplicate words."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from legwork.llm import crowded_seeds
from legwork.llm.passages import PassageConfig
from legwork.llm.seeded_alignment import SeededText, shared_passages

SPANS_TYPE = pa.list_(pa.struct({"start_word": pa.int64(), "end_word": pa.int64()}))


def find_covered_words(texts, match_params):
    n_texts = len(texts)
    words = [np.array(text, np.uint32).tobytes() for text in texts]
    key_columns = {
        "doc_id": [*range(n_texts)] * 2,
        "variant": [0, 0] * n_texts,
        "offset": [0, 0] * n_texts,
    }
    side_columns = {
        "is_source": [False] * n_texts + [True] * n_texts,
        "spans": pa.nulls(2 * n_texts, SPANS_TYPE),
    }
    tile = pa.table(key_columns | side_columns | {"words": words * 2})
    covered_positions = defaultdict(set)
    for doc_id, _, source_id, _, start, end, *_ in crowded_seeds._align_tile(
        tile, match_params
    ):
        assert source_id < doc_id
        covered_positions[doc_id].update(range(start, end))
    return covered_positions


@pytest.mark.parametrize(
    "rules",
    [
        PassageConfig(),
        PassageConfig(20, 0.9, max_drop=40),
        PassageConfig(30, 0.7, max_drop=5),
    ],
)
def test_indexed_alignment_matches_all_pairs_coverage(rules):
    rng = random.Random(0)
    match_params = rules.shape
    texts = []
    shared_lines = [
        rng.sample(range(10, 10**6), rules.min_words * fifths // 5)
        for fifths in (1, 1, 2, 3, 6, 12)
    ]
    for _ in range(90):
        text = []
        for _ in range(rng.randint(2, 4)):
            text += rng.choice(
                [*shared_lines, [rng.randrange(6)] * rng.randrange(rules.min_words)]
            )
            text += rng.choices(
                range(10, 300), k=rng.randrange(rules.min_words * 3 // 5)
            )
        texts.append(text)

    seeded = [
        SeededText(np.array(text, np.uint32).tobytes(), match_params.seed_words)
        for text in texts
    ]
    expected = defaultdict(set)
    for doc_id, text in enumerate(seeded):
        for match in (
            match
            for source in seeded[:doc_id]
            for match in shared_passages(text, source, match_params)
        ):
            expected[doc_id].update(range(match.start, match.end))
    assert find_covered_words(texts, match_params) == expected
    assert len(expected) > 45


def test_shared_passage_after_shared_header_is_aligned_once_per_text(monkeypatch):
    calls = []
    original_align = crowded_seeds.shared_passages
    monkeypatch.setattr(
        crowded_seeds,
        "shared_passages",
        lambda *args: calls.append(1) or original_align(*args),
    )
    rng = random.Random(0)
    texts = [
        [*range(20), *rng.sample(range(100, 2**32), 40), *range(30, 90)]
        for _ in range(300)
    ]
    assert find_covered_words(texts, PassageConfig().shape) == dict.fromkeys(
        range(1, 300), set(range(60, 120))
    )
    assert len(calls) == 299
