"""Collinear chaining of exact matches between two word sequences, and alignment of the chains.

Chaining follows Abouelhoda and Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison"
(2005), and alignment follows Ukkonen, "Algorithms for Approximate String Matching" (1985).
"""

import math
import operator
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise, product
from typing import NamedTuple

from firmlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Score per matched word. The gap penalty is 1 per word skipped in either sequence.
_MATCH_SCORE = 8


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for repeated passages and high-frequency seeds.

    A passage has at least ``min_words`` words, starts and ends with a matching word, and is unedited
    for at least a ``min_identity`` fraction of its length. A seed is high-frequency if it occurs in
    more than ``partners`` other texts. This determines how they are compared but excludes none.
    """

    min_words: int = 50
    min_identity: float = 0.8
    partners: int = 16

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity <= 1 or self.partners < 2:
            raise ValueError(
                "give a positive length, an identity up to 1 and two or more partners"
            )

    @property
    def seed_words(self) -> int:
        """The largest seed width, up to four words, that guarantees a match in every passage.

        Without a match, e edits leave at most (width - 1) * (e + 2) words unchanged.
        """
        unchanged = self.min_identity * self.min_words
        return min(math.ceil(round(unchanged / (self.min_words - unchanged + 2), 9)), 4)

    @property
    def least_bigrams(self) -> int:
        """The minimum bigrams a passage shares with its source; each edit breaks at most two."""
        return int((2 * self.min_identity - 1) * self.min_words) - 1


class Match(NamedTuple):
    """An exact match of ``length`` words at text offset ``at`` and source offset ``source_at``."""

    at: int
    source_at: int
    length: int


class Passage(NamedTuple):
    """A word range, the source range it repeats, and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxima:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, slots: int, min_value: tuple) -> None:
        self._tree = [min_value] * (slots + 1)

    def offer(self, slot: int, value: tuple) -> None:
        """Update the 1-based ``slot`` to ``value`` if that exceeds its current value."""
        while slot < len(self._tree) and self._tree[slot] < value:
            self._tree[slot] = value
            slot += slot & -slot

    def greatest(self, slots: int) -> tuple:
        """Return the maximum of the first ``slots`` values."""
        best = self._tree[0]
        while slots:
            best = max(best, self._tree[slots])
            slots &= slots - 1
        return best


def compute_chain_scores(
    matches: Sequence[Match], stride: int = 1
) -> tuple[list[int], list[int]]:
    """Return the best chain score ending at each sorted match, and its predecessor's index or -1.

    The gap penalty separates into a term for the preceding match and one for the following match,
    so a sweep over the text finds the best predecessor as a prefix maximum over source end offsets.
    If only one in every ``stride`` seeds was looked up, each match is weighted by ``stride``.
    """
    ends = sorted(
        (start + length, source_start + length, i)
        for i, (start, source_start, length) in enumerate(matches)
    )
    source_ends = sorted(end[1] for end in ends)
    prefix_maxima = PrefixMaxima(len(matches), (0, -1))
    n_inserted = 0
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while ends[n_inserted][0] <= start:
            end, source_end, i = ends[n_inserted]
            prefix_maxima.offer(
                bisect_right(source_ends, source_end), (scores[i] + end + source_end, i)
            )
            n_inserted += 1
        value, predecessor = prefix_maxima.greatest(
            bisect_right(source_ends, source_start)
        )
        prefix_score = max(value - start - source_start, 0)
        scores.append(_MATCH_SCORE * stride * length + prefix_score)
        predecessors.append(predecessor if prefix_score else -1)
    return scores, predecessors


def build_chains(
    matches: Sequence[Match], max_gap: int, stride: int = 1
) -> Iterator[list[Match]]:
    """Group matches into chains, best score first. A gap over ``max_gap`` words ends a chain."""
    matches = sorted(matches)
    scores, predecessors = compute_chain_scores(matches, stride)
    visited = {-1}
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i not in visited:
            start, source_start, length = matches[i]
            if (
                chain
                and max(chain[-1].at - start, chain[-1].source_at - source_start)
                - length
                > max_gap
            ):
                break
            chain.append(matches[i])
            visited.add(i)
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def margin_words(min_words: int, min_identity: float) -> int:
    """Return the maximum extension at each end of a chain: ``min_words`` plus the allowed edits."""
    return int(round(min_words / min_identity, 9))


def align(
    chain: Sequence[Match],
    words: list,
    source: list,
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain that meet the length and identity thresholds.

    Gaps are aligned by edit distance. Among the end extensions that give a valid passage, the one
    maximizing unchanged words minus edits is chosen. A segment with none is split at its worst gap.
    A gap with more edits than ``min_words`` unchanged words allow is treated as new text: its edits
    count against the passage, which is then reported as separate parts on either side of the gap.
    """
    max_extension = margin_words(min_words, min_identity)
    max_edits = max_extension - min_words
    anchors = [
        Passage(pos, pos + length, source_pos, source_pos + length, 0)
        for pos, source_pos, length in chain
    ]
    gaps = [
        (words[a.end : b.start], source[a.source_end : b.source_start])
        for a, b in pairwise(anchors)
    ]
    gap_edits = [_count_gap_edits(*gap, max_edits) for gap in gaps]
    cumulative_edits = [0, *accumulate(gap_edits)]

    @cache
    def extend_left(i: int) -> list[_Extension]:
        return _find_extensions(
            words,
            source,
            anchors[i].start,
            anchors[i].source_start,
            -max_extension,
            max_edits,
        )

    @cache
    def extend_right(i: int) -> list[_Extension]:
        return _find_extensions(
            words,
            source,
            anchors[i].end,
            anchors[i].source_end,
            max_extension,
            max_edits,
        )

    def build_passage(
        first: int, last: int, left: _Extension, right: _Extension
    ) -> Passage:
        return Passage(
            anchors[first].start - left.words,
            anchors[last].end + right.words,
            anchors[first].source_start - left.source_words,
            anchors[last].source_end + right.source_words,
            cumulative_edits[last] - cumulative_edits[first] + left.edits + right.edits,
        )

    segments = [(0, len(chain) - 1)]
    while segments:
        first, last = segments.pop()
        core = build_passage(first, last, _Extension(), _Extension())
        if extensions := _select_best_extensions(
            core, extend_left(first), extend_right(last), min_words, min_identity
        ):
            breaks = [i for i in range(first, last) if gap_edits[i] > max_edits]
            for head, tail in zip(
                [first, *(i + 1 for i in breaks)], [*breaks, last], strict=True
            ):
                left = extensions[0] if head == first else max(extend_left(head))
                yield build_passage(
                    head,
                    tail,
                    left,
                    extensions[1] if tail == last else max(extend_right(tail)),
                )
        elif first < last:
            worst_gap = max(
                range(first, last),
                key=lambda i: (gap_edits[i], -abs(2 * i - first - last)),
            )
            segments += [(first, worst_gap), (worst_gap + 1, last)]


def edit_distance(a: list, b: list, max_edits: int) -> int:
    """Return the Levenshtein distance between ``a`` and ``b``, capped at ``max_edits + 1``."""
    if a == b:
        return 0
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        if edits > max_edits or (len(a), len(b)) in wavefront:
            break
    return edits


class _Extension(NamedTuple):
    """An extension that ends on an unchanged word. ``gain`` is its unchanged words minus edits."""

    gain: int = 0
    words: int = 0
    source_words: int = 0
    edits: int = 0


def _count_gap_edits(a: list, b: list, max_edits: int) -> int:
    """Return the edit distance if within ``max_edits``, otherwise the positional mismatch count."""
    edits = edit_distance(a, b, max_edits)
    return (
        edits
        if edits <= max_edits
        else max(len(a), len(b)) - sum(map(operator.eq, a, b))
    )


def _find_extensions(
    words: list,
    source: list,
    start: int,
    source_start: int,
    max_extension: int,
    max_edits: int,
) -> list[_Extension]:
    """Return the longest extension per edit count, backwards if ``max_extension`` is negative."""
    a, b = (
        (
            seq[pos : pos + max_extension]
            if max_extension > 0
            else seq[max(pos + max_extension, 0) : pos][::-1]
        )
        for seq, pos in ((words, start), (source, source_start))
    )
    extensions, best = [_Extension()], _Extension()
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        previous_length = extensions[-1].words
        if ends := [
            (i, j)
            for i, j in wavefront
            if i > previous_length and j and a[i - 1] == b[j - 1]
        ]:
            i, j = max(ends)
            extensions.append(_Extension(i - 2 * edits, i, j, edits))
            best = max(best, extensions[-1])
        exhausted = extensions[-1].words == len(a) or extensions[
            -1
        ].source_words == len(b)
        if exhausted or edits - best.edits >= max_edits:
            break
    return extensions


def _select_best_extensions(
    core: Passage,
    left_options: list[_Extension],
    right_options: list[_Extension],
    min_words: int,
    min_identity: float,
) -> tuple[_Extension, _Extension] | None:
    """Return the highest-gain pair of extensions that makes ``core`` a valid passage, or None."""

    def meets_thresholds(pair: tuple[_Extension, _Extension]) -> bool:
        length = core.end - core.start + pair[0].words + pair[1].words
        edits = core.edits + pair[0].edits + pair[1].edits
        return length >= min_words and length - edits >= round(min_identity * length, 9)

    if meets_thresholds(best_pair := (max(left_options), max(right_options))):
        return best_pair
    valid_pairs = filter(meets_thresholds, product(left_options, right_options))
    return max(valid_pairs, key=lambda pair: pair[0].gain + pair[1].gain, default=None)


def _wavefronts(a: list, b: list) -> Iterator[list[tuple[int, int]]]:
    """Yield the furthest-reaching offsets in ``a`` and ``b`` per diagonal for 0, 1, 2... edits."""
    a_size, b_size = len(a), len(b)
    min_diagonal, starts = 0, [0]
    while True:
        wavefront = []
        for diagonal, i in enumerate(starts, min_diagonal):
            stop = a_size if a_size + diagonal < b_size else b_size - diagonal
            while i < stop and a[i] == b[i + diagonal]:
                i += 1
            wavefront.append((i, i + diagonal) if i < stop else (stop, stop + diagonal))
        yield wavefront
        # A substitution keeps the diagonal, a deletion decrements it and an insertion increments it.
        advanced = [i + 1 for i, _ in wavefront]
        inserted = [i for i, _ in wavefront]
        starts = list(map(max, [0, *advanced, 0], [*advanced, 0, 0], [0, 0, *inserted]))
        if min_diagonal > -a_size:
            min_diagonal -= 1
        else:
            del starts[0]
        del starts[b_size - min_diagonal + 1 :]
