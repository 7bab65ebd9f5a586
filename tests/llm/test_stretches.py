"""Test that the exhaustive search skips pairs that can't share a passage and shuffles the corpus words only twice."""

import random

import numpy as np
import pyarrow as pa
import pytest

from legwork.llm import stretches
from legwork.llm.passages import PassageConfig
from legwork.scratch import materialize
from tests.support import counting_rows, create_session


def codes_of(words):
    return np.array(words, np.uint32).tobytes()


def align_pairs(pairs, config=PassageConfig()):
    columns = ["doc_id", "offset", "source_offset", "words", "source_words"]
    rows = [
        dict(zip(columns, [doc_id, 0, 0, *map(codes_of, pair)]))
        for doc_id, pair in enumerate(pairs)
    ]
    return list(
        stretches._align_candidate_pairs(pa.RecordBatch.from_pylist(rows), config.shape)
    )


def test_skips_alignment_when_only_header_and_footer_match(monkeypatch):
    calls = []
    original_align = stretches.shared_passages
    monkeypatch.setattr(
        stretches,
        "shared_passages",
        lambda *args: calls.append(args) or original_align(*args),
    )
    rng = random.Random(0)
    texts = [
        [*range(1, 14), *rng.sample(range(100, 2**32), 60), *range(20, 33)]
        for _ in range(50)
    ]
    assert align_pairs([(text, texts[7]) for text in texts]) == [(7, 0, 86, 0, 86, 0)]
    assert len(calls) == 1


@pytest.mark.parametrize(
    "min_words, min_identity", [(50, 0.8), (20, 0.9), (30, 0.7), (16, 0.4)]
)
def test_bigram_prefilter_has_no_false_negatives(monkeypatch, min_words, min_identity):
    rng = random.Random(0)
    config = PassageConfig(min_words, min_identity)
    pairs = []
    for _ in range(600):
        source = rng.sample(range(1, 2**32), min_words + rng.randrange(6))
        text = list(source)
        # The synthetic edits are non-adjacent so that each one breaks two bigrams.
        positions = range(4, len(text) - 4, 2)
        for pos in sorted(
            rng.sample(
                positions, min(round(len(text) * (1 - min_identity)), len(positions))
            ),
            reverse=True,
        ):
            text[pos : pos + 1] = rng.choice([[pos]] * 6 + [[], [pos, text[pos]]])
        pairs.append((text, source))
    prefiltered_results = align_pairs(pairs, config)
    monkeypatch.setattr(
        stretches, "_may_share", lambda batch, _shape: np.ones(len(batch), bool)
    )
    assert prefiltered_results == align_pairs(pairs, config)
    assert len(prefiltered_results) >= 100


def test_shuffles_words_twice_and_seeds_once(spark, tmp_path):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = np.random.default_rng(0).integers(2**32, size=(300, 2000))
    rows = [
        (doc_id, 0, codes_of(text)) for doc_id, text in enumerate([*texts, texts[0]])
    ]
    words_df = materialize(
        session.createDataFrame(rows, "doc_id long, variant long, words binary")
    )
    with counting_rows(session, tmp_path) as counts:
        regions = stretches._find_candidate_regions(
            words_df, PassageConfig().shape
        ).collect()
    assert sorted((row.doc_id, row.offset, row.words) for row in regions) == [
        rows[0],
        rows[-1],
    ]
    assert counts["shuffled bytes"] < 3.5 * len(codes_of(texts))
