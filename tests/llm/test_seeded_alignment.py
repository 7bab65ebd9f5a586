"""Test that pruning alignment start positions in repetitive texts reduces work without missing passages."""

import random

import numpy as np
import pytest

from legwork.llm import seeded_alignment
from legwork.llm.passages import PassageConfig
from legwork.llm.seeded_alignment import SeededText, shared_passages


def find_shared_passages(text, source, rules=PassageConfig()):
    seeded_texts = [
        SeededText(np.array(words, np.uint32).tobytes(), rules.shape.seed_words)
        for words in (text, source)
    ]
    return list(shared_passages(*seeded_texts, rules.shape))


def test_skips_repetitive_regions_with_too_few_shared_words(monkeypatch):
    starts = []
    original_align = seeded_alignment._longest_from
    monkeypatch.setattr(
        seeded_alignment,
        "_longest_from",
        lambda *args: starts.append(args[0]) or original_align(*args),
    )
    assert (
        find_shared_passages(np.repeat([1, 2, 3, 4, 5, 6], 14), np.repeat([1, 6], 350))
        == []
    )
    assert find_shared_passages(
        np.repeat([1, 2, 3, 4], 55), np.repeat([1, 2, 9, 4], 55)
    ) == [
        (0, 110, 0, 110, 0),
        (165, 220, 165, 220, 0),
    ]
    assert starts == [(0, 0), (165, 165)]


@pytest.mark.parametrize(
    "rules",
    [PassageConfig(), PassageConfig(min_words=20, min_identity=0.9, max_drop=40)],
)
def test_pruning_preserves_passages_in_repetitive_text(monkeypatch, rules):
    rng = random.Random(0)

    def generate_repetitive_text():
        return np.repeat(
            rng.choices(rng.sample(range(5), 3), k=6),
            rng.choices([1, 3, 9, 20, 23, 45], k=6),
        )

    pairs = [
        (generate_repetitive_text(), generate_repetitive_text()) for _ in range(100)
    ]
    pruned_results = [find_shared_passages(*pair, rules) for pair in pairs]
    monkeypatch.setattr(SeededText, "loops", False)
    assert pruned_results == [find_shared_passages(*pair, rules) for pair in pairs]
    assert sum(map(bool, pruned_results)) >= 10


def test_alignment_extends_with_only_deletions_after_source_repeat_ends(monkeypatch):
    calls = []
    original_bisect = seeded_alignment.bisect_right
    monkeypatch.setattr(
        seeded_alignment,
        "bisect_right",
        lambda *args: calls.append(args) or original_bisect(*args),
    )
    passages = find_shared_passages([1] * 400, np.repeat([2, 1, 3], 64))
    assert (
        passages[:2] == [(0, 80, 64, 128, 16), (80, 160, 64, 128, 16)]
        and passages[-1].end == 400
    )
    assert len(calls) < 100 * len(passages)
