"""Approximate multi-pattern search over a batch of texts, with a maximum edit distance per passage.

If a passage is split into k + 1 pieces, any match with at most k edits contains one piece unchanged,
so only exact piece hits need verification. Most hits are false positives, so a vectorized prefilter
first checks each hit together with its neighboring pieces. By the same pigeonhole argument, this
introduces no false negatives (Navarro and Baeza-Yates, "Very fast and simple approximate string
matching", 1999).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np

from roadtally.llm.batches import sizes_to_offsets, slice_by_size, spread
from roadtally.llm.text_arrays import Letters, SpanHashes

_PROBE_CHARS = 16
_GROUP_PIECES = 3
_GROUP_CHARS = 32
# The group prefilter uses a reduced alphabet. Collisions can cause false positives, never false negatives.
_ALPHABET_SIZE = 32
_HIT_BATCH_SIZE = 32_768


def edit_distances[Bits: (int, np.ndarray)](
    match_masks: Iterable[Bits], length: Bits, full_mask: Bits
) -> Iterator[Bits]:
    """Yield, for each text position, the minimum edit distance between a pattern and a substring ending there.

    `match_masks` holds one bitmask per text position, marking the pattern characters equal to it.
    `full_mask` has all bits in use set. Pass integers for a single pattern of any length, or unsigned
    arrays for many short patterns at once. Variable names follow Myers, "A fast bit-vector algorithm
    for approximate string matching", 1999.
    """
    pv = full_mask
    mv = full_mask ^ full_mask
    distance = length
    last_bit = length - 1
    for eq in match_masks:
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        distance = distance + (ph >> last_bit & 1) - (mh >> last_bit & 1)
        ph = ph << 1
        pv = (mh << 1 | ~(xv | ph)) & full_mask
        mv = ph & xv
        yield distance


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    distances = edit_distances(
        map(char_masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
    )
    return min(
        ((distance, end) for end, distance in enumerate(distances, 1)),
        default=(len(pattern), 0),
    )


def find_closest_substring(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the first best match for `pattern` in `text`."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


class PieceIndex:
    """Hash index of passage pieces. Passage `p` is `codes[starts[p]:][:lengths[p]]`."""

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
    ):
        self._lengths, self._budgets = lengths, max_edits
        self._passage, rank = spread(max_edits + 1)
        num_pieces = max_edits[self._passage] + 1
        passage_lengths = lengths[self._passage]
        self._offset = rank * passage_lengths // num_pieces
        piece_sizes = (rank + 1) * passage_lengths // num_pieces - self._offset
        piece_starts = starts[self._passage] + self._offset

        num_groups = max_edits // _GROUP_PIECES + 1
        self._group = (
            sizes_to_offsets(num_groups)[self._passage]
            + rank * num_groups[self._passage] // num_pieces
        )
        self._index_groups(codes, piece_starts, piece_sizes)
        self._index_hashes(codes, piece_starts, np.minimum(piece_sizes, _PROBE_CHARS))

    def _index_groups(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        _, first_piece, piece_counts = np.unique(
            self._group, return_index=True, return_counts=True
        )
        self._group_budget, self._group_offset = (
            piece_counts - 1,
            self._offset[first_piece],
        )
        self._group_length = np.minimum(
            np.add.reduceat(sizes, first_piece), _GROUP_CHARS
        ).astype(np.uint32)
        self._group_bits = np.zeros(len(first_piece) * _ALPHABET_SIZE, np.uint32)
        for bit in range(_GROUP_CHARS):
            groups = np.flatnonzero(self._group_length > bit)
            self._group_bits[
                groups * _ALPHABET_SIZE
                + codes[starts[first_piece[groups]] + bit] % _ALPHABET_SIZE
            ] |= (1 << bit)

    def _index_hashes(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        hashes = SpanHashes(codes).between(starts, starts + sizes)
        self._sizes = np.unique(sizes).tolist()
        self._by_hash = np.argsort(hashes)
        self._hashes, self._sharers = np.unique(hashes, return_counts=True)
        self._first_sharer = sizes_to_offsets(self._sharers)
        self._shift = 64 - min(len(hashes).bit_length() + 6, 25)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of hit positions and the indices of the pieces that start at them."""
        span_hashes = SpanHashes(codes)
        position_chunks, entry_chunks = [], []
        for size in self._sizes:
            hashes = span_hashes.of_length(size)
            positions = np.flatnonzero(
                self._occupied.take((hashes >> self._shift).view(np.int64))
            )
            entries = np.searchsorted(self._hashes, hashes[positions])
            is_hit = self._hashes.take(entries, mode="clip") == hashes[positions]
            position_chunks.append(positions[is_hit])
            entry_chunks.append(entries[is_hit])
        positions = np.concatenate(position_chunks)
        entries = np.concatenate(entry_chunks)
        for batch in slice_by_size(self._sharers[entries], _HIT_BATCH_SIZE):
            hit_idx, rank = spread(self._sharers[entries[batch]])
            yield positions[batch][hit_idx], self._by_hash[
                self._first_sharer[entries[batch]][hit_idx] + rank
            ]

    def _group_fits(
        self, symbols: np.ndarray, passage_starts: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Check whether each group matches at its offset from `passage_starts` with fewer edits than pieces."""
        slack = _GROUP_PIECES - 1
        starts = passage_starts + self._group_offset[groups] - slack
        row_offsets = groups * _ALPHABET_SIZE
        match_masks = (
            self._group_bits.take(
                row_offsets + symbols.take(starts + step, mode="clip")
            )
            for step in range(_GROUP_CHARS + 2 * slack)
        )
        distances = edit_distances(
            match_masks, self._group_length[groups], ~np.zeros(len(groups), np.uint32)
        )
        return reduce(np.minimum, distances) <= self._group_budget[groups]

    def regions(self, texts: Letters) -> dict[tuple[int, int], list[list[int]]]:
        """Return disjoint candidate ranges of `texts.codes`, keyed by (text, passage) index, all in sorted order."""
        symbols = (texts.codes % _ALPHABET_SIZE).astype(np.uint8)
        candidates = set()
        for positions, pieces in self._hits(texts.codes):
            passage_starts = positions - self._offset[pieces]
            mask = self._group_fits(symbols, passage_starts, self._group[pieces])
            candidates.update(
                zip(
                    texts.text_at(positions[mask]).data,
                    self._passage[pieces[mask]].data,
                    passage_starts[mask].data,
                )
            )

        regions = defaultdict(list)
        for text_idx, passage_idx, passage_start in sorted(candidates):
            start = max(
                passage_start - self._budgets[passage_idx], texts.bounds[text_idx] + 1
            )
            stop = min(
                passage_start + self._lengths[passage_idx] + self._budgets[passage_idx],
                texts.bounds[text_idx + 1] - 1,
            )
            ranges = regions[text_idx, passage_idx]
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1] = stop
            else:
                ranges.append([start, stop])
        return regions
