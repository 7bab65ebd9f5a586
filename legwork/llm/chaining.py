"""Collinear chaining of exact matches between two texts, with word-level gap alignment and X-drop extension."""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple


class Match(NamedTuple):
    """An alignment of text words [start, end) to source words [source_start, source_end) with ``n_edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int = 0


class PrefixMaxTree:
    """A 1-indexed Fenwick tree with O(log n) point updates and prefix maximum queries."""

    LEAST = (-math.inf, -1)

    def __init__(self, size: int):
        self._nodes = [self.LEAST] * (size + 1)

    def raise_to(self, position: int, value: tuple[float, int]) -> None:
        """Set the entry at ``position`` to the maximum of its current value and ``value``."""
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], value)
            position += position & -position

    def up_to(self, position: int) -> tuple[float, int]:
        """Return the maximum value up to and including ``position``."""
        prefix_max = self.LEAST
        while position:
            prefix_max = max(prefix_max, self._nodes[position])
            position -= position & -position
        return prefix_max


def build_collinear_chains(
    anchors: Sequence[Match], gap_cost: float
) -> list[list[Match]]:
    """Partition ``anchors``, which must be sorted by start, into collinear chains. The best chain comes first.

    A chain's score is the word count of its anchors minus ``gap_cost`` per gap word in either text.
    The gap penalty decomposes into one term for an anchor's end and one for the next anchor's start,
    so the best predecessor is a prefix maximum over the source ends of anchors that have already ended
    (Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005).
    """
    if len(anchors) == 1:
        return [list(anchors)]
    source_ends = sorted({anchor.source_end for anchor in anchors})
    score_tree = PrefixMaxTree(len(source_ends))
    pending = sorted(range(len(anchors)), key=lambda index: -anchors[index].end)
    scores, predecessors = [], []
    for anchor in anchors:
        while (previous := anchors[pending[-1]]).end <= anchor.start:
            index = pending.pop()
            adjusted_score = scores[index] + gap_cost * (
                previous.end + previous.source_end
            )
            score_tree.raise_to(
                bisect_right(source_ends, previous.source_end), (adjusted_score, index)
            )
        adjusted_score, index = score_tree.up_to(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = adjusted_score - gap_cost * (anchor.start + anchor.source_start)
        scores.append(anchor.end - anchor.start + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    chains, unused = [], set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Match],
    text: Sequence[int],
    source: Sequence[int],
    edit_cost: float,
    max_drop: float,
) -> Iterator[Match]:
    """Yield the local alignments along a chain.

    An alignment's score is its word count minus ``edit_cost`` per edit, and is never negative. A gap
    is bridged if that lowers the score by at most ``max_drop``. Otherwise, a new alignment starts at
    the next anchor. Both ends of each alignment are extended to maximize its score.
    """

    def extend_match(
        match: Match, prev_anchor: Match | None, next_anchor: Match | None
    ) -> Match:
        low, source_low = (
            (prev_anchor.start, prev_anchor.source_start) if prev_anchor else (0, 0)
        )
        high, source_high = (
            (next_anchor.end, next_anchor.source_end) if next_anchor else (None, None)
        )
        before = (
            text[low : match.start][::-1],
            source[source_low : match.source_start][::-1],
        )
        after = text[match.end : high], source[match.source_end : source_high]
        left = _find_best_extension(*before, edit_cost, max_drop)
        right = _find_best_extension(*after, edit_cost, max_drop)
        return Match(
            match.start - left.end,
            match.end + right.end,
            match.source_start - left.source_end,
            match.source_end + right.source_end,
            match.n_edits + left.n_edits + right.n_edits,
        )

    left_bound, current = None, chain[0]
    for previous, anchor in zip(chain, chain[1:]):
        gap = (
            text[current.end : anchor.start],
            source[current.source_end : anchor.source_start],
        )
        max_penalty = min(
            anchor.end - current.start - edit_cost * current.n_edits,
            len(gap[0]) + max_drop,
        )
        n_edits = edit_distance(*gap, limit=int(max_penalty / edit_cost))
        if n_edits is None:
            yield extend_match(current, left_bound, anchor)
            left_bound, current = previous, anchor
        else:
            current = current._replace(
                end=anchor.end,
                source_end=anchor.source_end,
                n_edits=current.n_edits + n_edits,
            )
    yield extend_match(current, left_bound, None)


def edit_distance(text: Sequence[int], source: Sequence[int], limit: int) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds ``limit``."""
    for n_edits, wavefront in enumerate(
        islice(_iter_wavefronts(text, source), limit + 1)
    ):
        if wavefront.get(len(source) - len(text)) == len(text):
            return n_edits
    return None


def extension_reaches(
    text: Sequence[int],
    source: Sequence[int],
    n_words: int,
    edit_cost: float,
    max_drop: float,
) -> bool:
    """Check whether a prefix alignment covers ``n_words`` of either input before its score drop exceeds ``max_drop``."""
    if max(len(text), len(source)) < n_words:
        return False
    best_score = 0
    for n_edits, wavefront in enumerate(_iter_wavefronts(text, source)):
        max_offset = max(wavefront.values())
        if max_offset + n_edits >= n_words and any(
            offset + max(diag, 0) >= n_words for diag, offset in wavefront.items()
        ):
            return True
        score = max_offset - edit_cost * n_edits
        best_score = max(best_score, score)
        if score < best_score - max_drop:
            return False


def _find_best_extension(
    text: Sequence[int], source: Sequence[int], edit_cost: float, max_drop: float
) -> Match:
    """Find the highest-scoring prefix alignment, using ``max_drop`` as the X-drop threshold."""
    best_score, best_match = 0, Match(0, 0, 0, 0)
    for n_edits, wavefront in enumerate(_iter_wavefronts(text, source)):
        diag = max(wavefront, key=wavefront.get)
        score = wavefront[diag] - edit_cost * n_edits
        if score > best_score:
            best_score = score
            best_match = Match(0, wavefront[diag], 0, wavefront[diag] + diag, n_edits)
        if (
            score < best_score - max_drop
            or len(text) - edit_cost * (n_edits + 1) <= best_score
        ):
            return best_match


def _iter_wavefronts(
    text: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest ``text`` offset reachable on each diagonal with 0, 1, 2... edits (Ukkonen, 1985)."""
    n_words, n_source_words = len(text), len(source)
    diagonals, prev_offsets = range(1), [-1, -1, -1]
    while True:
        wavefront = {}
        for diag, inserted, replaced, deleted in zip(
            diagonals, prev_offsets, prev_offsets[1:], prev_offsets[2:]
        ):
            # ``max`` and ``min`` are inlined because their call overhead would dominate the runtime.
            offset = (replaced if replaced > deleted else deleted) + 1
            offset = inserted if inserted > offset else offset
            stop = n_words if n_words < n_source_words - diag else n_source_words - diag
            while offset < stop and text[offset] == source[offset + diag]:
                offset += 1
            wavefront[diag] = offset if offset < stop else stop
        yield wavefront
        expand_left = diagonals.start > -n_words
        prev_offsets = [-1] * (1 + expand_left) + [*wavefront.values(), -1, -1]
        diagonals = range(
            diagonals.start - expand_left,
            diagonals.stop + (diagonals.stop <= n_source_words),
        )
