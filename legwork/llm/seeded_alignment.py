"""Seed-and-extend alignment to find all passages shared by two texts, with bounds on seed spacing in a passage."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np

from legwork.llm.blocks import lengths_to_offsets, concat_ranges, run_start_mask
from legwork.llm.chaining import Match
from legwork.llm.words import compute_window_hashes

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AlignmentParams:
    """Length and scoring parameters for passage alignment.

    A passage has at least ``min_words`` words, and starts and ends with a seed: an exact match of ``seed_words``
    words. Its score, the word count minus ``edit_cost`` per edit, must be non-negative. In passages of up to
    ``short_words`` words, edits may occur anywhere. A longer one could contain two passages, so it ends where
    its score falls ``max_drop`` below the best score so far (X-drop).
    """

    min_words: int
    seed_words: int
    edit_cost: float
    max_drop: float

    @property
    def short_words(self) -> int:
        """The length up to which a passage is never split."""
        return 2 * self.min_words

    @property
    def miss_cost(self) -> float:
        """The minimum cost of an unmatched seed, since one edit breaks at most ``seed_words`` seeds."""
        return self.edit_cost / self.seed_words

    @property
    def max_step(self) -> int:
        """The maximum distance between consecutive seeds in a passage."""
        step = (self.max_drop + self.miss_cost - self.seed_words) / (self.miss_cost - 1)
        return math.ceil(max(step, self.short_words / self.miss_cost + 1))

    @property
    def reach(self) -> tuple[int, int]:
        """The (min, max) seed pair distance. Every word of a passage is enclosed by a seed pair within this range."""
        min_distance = self.min_words - self.seed_words
        return min_distance, min_distance + self.max_step

    @cached_property
    def max_drift(self) -> int:
        """The maximum change in diagonal (source position minus text position) of a passage within ``reach``."""
        return self.in_source(self.reach[1])[1] - self.reach[1]

    @cached_property
    def wall(self) -> int:
        """A number of consecutive edits that exceeds both a short passage's edit budget and ``max_drop``."""
        return (
            int(
                max(
                    self.short_words / self.edit_cost,
                    self.max_drop / (self.edit_cost - 1),
                )
            )
            + 2
        )

    @cached_property
    def densest_edits(self) -> tuple[int, int]:
        """A window size in words, and the maximum number of edits a passage can have in such a window."""
        window_size = max(int(self.short_words - self.max_drop), self.min_words)
        return window_size, self.in_source(window_size)[1] - window_size + 1

    def in_source(self, distance: int) -> tuple[int, int]:
        """Return the (min, max) distance in the source between two seeds that are ``distance`` apart in a passage."""
        max_edits = int(
            max(distance + self.max_drop, self.short_words) / self.edit_cost
        )
        return max(distance - max_edits, 0), distance + max_edits


class SeededText:
    """A text's 32-bit word codes and seeds. Each seed has two keys: one with the previous word, one with the next."""

    def __init__(self, codes: bytes, seed_words: int):
        self.words = memoryview(codes).cast("I")
        words = np.frombuffer(codes, np.uint32)
        seed_hashes = compute_window_hashes(words, seed_words) & ~_LOW_32_BITS_MASK
        self.keys = np.array([seed_hashes, seed_hashes])
        self.keys[0, 1:] |= words[:-seed_words]
        self.keys[1, :-1] |= words[seed_words:]

    @cached_property
    def index(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The sorted keys and their positions in the text, for each of the two key types."""
        return [
            (keys[order], order) for keys, order in zip(self.keys, self.keys.argsort())
        ]

    @cached_property
    def listed(self) -> list[int]:
        """The word codes as a list, for faster element access."""
        return self.words.tolist()

    @cached_property
    def vocabulary(self) -> np.ndarray:
        """The sorted distinct word codes."""
        words = np.sort(self.words)
        return words[run_start_mask(words)]

    @property
    def loops(self) -> bool:
        """Whether the text is highly repetitive, so that a few shared seeds produce a large number of matches."""
        return 3 * len(self.vocabulary) < len(self.words)


def shared_passages(
    text: SeededText, source: SeededText, shape: AlignmentParams
) -> Iterator[Match]:
    """Yield matches that cover the words of all shared passages. Each is the longest match from its start."""
    extension_bounds = []
    if text.loops or source.loops:
        for query, target in (text, source), (source, text):
            extension_bounds.append(_compute_extension_bounds(query, target, shape))
            if extension_bounds[-1][1].max(initial=0) < shape.min_words:
                return
    text_ends, source_ends = (
        positions + shape.seed_words
        for positions in _find_boundary_seeds(text, source, shape.seed_words, 1)
    )
    ends_by_diagonal = defaultdict(list)
    last_end = int(text_ends.max(initial=0))
    for end, diagonal in zip(text_ends.tolist(), (source_ends - text_ends).tolist()):
        ends_by_diagonal[diagonal].append(end)

    starts, source_starts = _find_boundary_seeds(text, source, shape.seed_words, 0)
    source_limits = np.ceil(
        (source_ends.max(initial=0) - source_starts) / (1 - 1 / shape.edit_cost)
    ).astype(np.int64)
    priorities = max_ends = np.minimum(last_end, starts + source_limits)
    if extension_bounds:
        (lengths, max_words), (_, max_source_words) = extension_bounds
        limits = lengths[starts], max_words[starts], max_source_words[source_starts]
        max_ends = np.minimum(priorities, starts + np.minimum.reduce(limits))
    candidates = np.stack([-priorities, starts, source_starts, max_ends], axis=1)[
        max_ends - starts >= shape.min_words
    ].tolist()
    # Defer starts inside the covered range and try those that could extend farthest first.
    # This keeps repetitive texts cheap to align.
    covered_end, dominated_starts, heap = 0, set(), []
    for candidate in [*candidates, [0, last_end, 0, 0]]:
        while heap and covered_end < candidate[1]:
            _, start, source_start, farthest = heappop(heap)
            if farthest > covered_end and (start, source_start) not in dominated_starts:
                match = _longest_from(
                    (start, source_start),
                    text.listed,
                    source.listed,
                    ends_by_diagonal,
                    farthest,
                    dominated_starts,
                    shape,
                )
                if (
                    match.end - match.start >= shape.min_words
                    and match.end > covered_end
                ):
                    covered_end = match.end
                    yield match
        heappush(heap, candidate)


def _compute_extension_bounds(
    query: SeededText, target: SeededText, shape: AlignmentParams
) -> tuple[np.ndarray, np.ndarray]:
    """For each start in ``query``, return a passage's maximum span and the implied length limit in either text.

    Each word missing from the ``target`` vocabulary costs an edit. A passage cannot contain enough of these
    to score below 0, and never spans ``AlignmentParams.wall`` of them in a row.
    """
    words = np.asarray(query.words)
    vocabulary = target.vocabulary
    n_in_vocab = lengths_to_offsets(
        vocabulary.take(vocabulary.searchsorted(words), mode="clip") == words
    )
    positions = np.arange(len(n_in_vocab))
    scores = positions - shape.edit_cost * (positions - n_in_vocab)
    # The 0.01 tolerances allow for floating-point rounding.
    ends = (-np.maximum.accumulate(scores[::-1])[::-1]).searchsorted(
        0.01 - scores, "right"
    ) - 1
    gap_starts = np.append(
        np.flatnonzero(n_in_vocab[shape.wall :] == n_in_vocab[: -shape.wall]),
        len(words),
    )
    ends = np.minimum(ends, gap_starts[gap_starts.searchsorted(positions)])
    return ends - positions, (
        (n_in_vocab[ends] - n_in_vocab) / (1 - 1 / shape.edit_cost) + 0.01
    ).astype(np.int64)


def _find_boundary_seeds(
    text: SeededText, source: SeededText, seed_words: int, side: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in both texts of the first (``side=0``) or last (``side=1``) seed of every exact match.

    Results are sorted by position in ``text``. Boundary seeds are matching seeds whose adjacent words differ, so
    for two repetitive texts their count grows linearly with text length rather than quadratically.
    """
    keys, (source_keys, key_positions) = text.keys[side], source.index[side]
    low = source_keys.searchsorted(keys & ~_LOW_32_BITS_MASK)
    high = source_keys.searchsorted(keys | _LOW_32_BITS_MASK, "right")
    inner_low = source_keys.searchsorted(keys)
    inner_high = source_keys.searchsorted(keys, "right")
    # The seed at the edge of the text has no adjacent word to match.
    inner_high[-side] = inner_low[-side]
    counts = np.concatenate([inner_low - low, high - inner_high])
    text_pos = np.arange(len(counts)).repeat(counts) % len(keys)
    source_pos = key_positions[concat_ranges(np.concatenate([low, inner_high]), counts)]
    offsets = np.arange(seed_words)[:, None]
    verified = np.flatnonzero(
        (
            np.asarray(text.words)[text_pos + offsets]
            == np.asarray(source.words)[source_pos + offsets]
        ).all(0)
    )
    order = verified[np.lexsort((source_pos[verified], text_pos[verified]))]
    return text_pos[order], source_pos[order]


def _compute_length_bounds(
    corner: tuple[int, int], ends: dict[int, list[int]], shape: AlignmentParams
) -> tuple[int, int]:
    """Return length bounds for a short passage and for the initial segment of any passage starting at ``corner``.

    The bounds are derived from the match ``ends`` on nearby diagonals.
    """
    start, source_start = corner
    short_end = start
    last_end = start
    min_end = start + shape.min_words
    max_end = start + shape.short_words
    for drift in range(-shape.max_drift, shape.max_drift + 1):
        if positions := ends.get(source_start - start + drift):
            if positions[-1] > last_end:
                last_end = positions[-1]
            if positions[0] <= max_end:
                end = positions[bisect_right(positions, max_end) - 1]
                if (
                    end > short_end
                    and end >= min_end
                    and end - start >= shape.edit_cost * abs(drift)
                ):
                    short_end = end
    return short_end - start, last_end - start


def _longest_from(
    corner: tuple[int, int],
    text: Sequence[int],
    source: Sequence[int],
    ends: dict[int, list[int]],
    farthest: int,
    passed: set[tuple[int, int]],
    shape: AlignmentParams,
) -> Match:
    """Return the longest alignment with a non-negative score from ``corner`` to one of the ``ends``.

    ``corner`` is the (text, source) start position, ``ends`` maps each diagonal to its match end positions, and
    ``farthest`` is an upper bound on the end. Starts that cannot yield a better alignment are added to ``passed``.
    """
    start, source_start = corner
    longest = Match(start, start, source_start, source_start)
    wavefront = {source_start - start: start}
    n_edits = 0
    best_score = 0
    visited_starts = []
    n_words, n_source_words = len(text), len(source)
    max_short_length, max_prefix_length = _compute_length_bounds(corner, ends, shape)
    if max_prefix_length < shape.min_words:
        return longest
    short_edit_budget = max_short_length / shape.edit_cost
    deletions_only = False
    best_end = start
    while (
        wavefront
        and best_end < farthest
        and (zero_score_pos := start + shape.edit_cost * n_edits) <= farthest
    ):
        next_wavefront = {}
        min_score = (
            best_score - shape.max_drop if n_edits > short_edit_budget else -math.inf
        )
        for diagonal, run_start in wavefront.items():
            pos = run_start
            source_stop = n_source_words - diagonal
            stop = n_words if n_words < source_stop else source_stop
            while pos < stop and text[pos] == source[pos + diagonal]:
                pos += 1
            score = pos - zero_score_pos
            if score < min_score:
                continue
            if score >= best_score:
                best_score = score
                if run_start >= zero_score_pos:
                    visited_starts.append((run_start, run_start + diagonal))
            if (
                pos > best_end
                and score >= 0
                and diagonal in ends
                and (n_ends_reached := bisect_right(ends[diagonal], pos))
            ):
                end = ends[diagonal][n_ends_reached - 1]
                if end >= zero_score_pos and end > best_end:
                    longest, best_end = (
                        Match(start, end, source_start, end + diagonal, n_edits),
                        end,
                    )
            # If no word can match after the first exact match, only deletions can extend the alignment.
            if not n_edits and best_end == pos:
                deletions_only = set(text[pos : pos + shape.wall]).isdisjoint(
                    source[pos + diagonal : pos + diagonal + shape.wall]
                )
            # Extend by one substitution, deletion or insertion.
            if (
                pos < stop
                and not deletions_only
                and next_wavefront.get(diagonal, -1) <= pos
            ):
                next_wavefront[diagonal] = pos + 1
            if pos < n_words and next_wavefront.get(diagonal - 1, -1) <= pos:
                next_wavefront[diagonal - 1] = pos + 1
            if (
                pos < source_stop
                and not deletions_only
                and next_wavefront.get(diagonal + 1, -1) < pos
            ):
                next_wavefront[diagonal + 1] = pos
        wavefront, n_edits = next_wavefront, n_edits + 1
    passed.update(
        visited
        for visited in visited_starts
        if visited[0] + shape.short_words <= longest.end
    )
    return longest
