"""Flat NumPy representations of a batch of texts, as words or code points."""

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtally.llm.batches import sizes_to_offsets

SPACE, INVISIBLE = ord(" "), 0

# The fractional part of the golden ratio. It is odd, so its powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and per-text offsets of a newly built (unsliced) string array."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]), offsets


class Words:
    """The words of a batch of texts, split on ASCII whitespace and indexed across the whole batch.

    `joined` holds each word followed by one space; word `i` starts at byte `bounds[i]`. Text `t` has
    `counts[t]` words, starting at word `first[t]`.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = _get_utf8_buffers(_pad_with_spaces(texts))
        in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        self.first = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.first)
        self.bounds = sizes_to_offsets(ends - starts + 1)
        in_word[ends] = True
        self.joined = data[in_word]
        self.joined[self.bounds[1:] - 1] = SPACE
        self._starts = starts
        self._text_bounds = text_offsets

    def byte_ranges(self, start: np.ndarray, stop: np.ndarray) -> zip:
        """Return the byte range in `joined` of each word range `[start, stop)`."""
        return zip(self.bounds[start].data, (self.bounds[stop] - 1).data)

    def source_offsets(self, text_idx: int) -> np.ndarray:
        """Return the byte offset of each word in the original text, followed by the text's length."""
        starts = self._starts[self.first[text_idx] : self.first[text_idx + 1]]
        return (
            np.append(starts, self._text_bounds[text_idx + 1] - 1)
            - self._text_bounds[text_idx]
            - 1
        )


class Letters(NamedTuple):
    """The code points of a batch of texts. Text `t` starts at `bounds[t]` and has a leading and trailing space."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray) -> "Letters":
        """Build from `texts`, mapping each code point through the lookup `table`."""
        padded = _pad_with_spaces(texts)
        codes = np.frombuffer(
            str(_get_utf8_buffers(padded)[0].data, "utf-8").encode("utf-32-le"),
            np.uint32,
        )
        return cls(
            table.take(codes), sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        )

    def squeezed(self) -> tuple["Letters", np.ndarray]:
        """Drop invisible characters and collapse repeated spaces. Also return each kept character's original index."""
        visible_idx = np.flatnonzero(self.codes != INVISIBLE)
        is_letter = self.codes.take(visible_idx) != SPACE
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[np.searchsorted(visible_idx, self.bounds[:-1])] = True
        source_idx = visible_idx[keep_mask]
        return (
            Letters(
                self.codes.take(source_idx), np.searchsorted(source_idx, self.bounds)
            ),
            source_idx,
        )

    def string(self, start: int = 0, stop: int | None = None) -> str:
        return str(self.codes[start:stop].data, "utf-32-le")

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def build_letter_table(
    normalize: Callable[[str], str], also_keep: str = ""
) -> np.ndarray:
    """Build a lookup table for `Letters.of` that applies `normalize` and maps non-alphanumerics to spaces.

    Format characters and combining diacritical marks map to `INVISIBLE`. Ideographs beyond the first
    two Unicode planes are unchanged.
    """

    def map_char(char: str) -> int:
        if category(char) == "Cf" or 0x300 <= ord(char) < 0x370:
            return INVISIBLE
        normalized = normalize(char)
        return (
            ord(normalized)
            if category(normalized)[0] in "LMN" or normalized in also_keep
            else SPACE
        )

    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x20000] = [map_char(chr(code)) for code in range(0x20000)]
    return table


@lru_cache(maxsize=1)
def _compute_hash_powers(bits: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]


class SpanHashes:
    """Polynomial rolling hashes of arbitrary spans of an array, in constant time per span.

    Equal spans have equal hashes regardless of position. Collisions are possible, so treat matches as candidates.
    """

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _compute_hash_powers(
            max(19, (len(values) + 1).bit_length())
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[1 : len(values) + 1], out=self._sums[1:])

    def between(
        self, start: np.ndarray | slice, stop: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[stop] - self._sums[start]) * self._inverses[start]

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every span of the given length, indexed by start position."""
        return self.between(
            slice(max(0, len(self._sums) - length)), slice(length, None)
        )
