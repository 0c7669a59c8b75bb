"""Sparse word-level suffix trees, truncated at the window length.

Each window of a text is represented by one suffix that starts inside it. The choice depends only on the
window's content, so identical windows select the same relative position. Adjacent windows usually share
a suffix. A *fragment* is the text covered by a suffix's windows, and its `lead` is the number of words
before the suffix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtally.llm.batches import sizes_to_offsets, build_struct_lists, spread
from roadtally.llm.text_arrays import SpanHashes, Words

SUFFIXES_SCHEMA = "array<struct<prefix: bigint, first: int, windows: int, lead: int>>"

_NO_WORD = -1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def choose_suffixes(texts: pa.Array, window: int, prefix_words: int) -> pa.Array:
    """Select the representative suffixes of each text, in the format of `SUFFIXES_SCHEMA`.

    Each entry holds the `prefix` hash and the number of consecutive `windows`, starting at word `first`,
    that selected it. A window selects its leftmost prefix with the minimum hash (Schleimer et al.,
    "Winnowing", 2003).
    """
    words = Words(texts)
    prefix_hashes = SpanHashes(words.joined).between(
        words.bounds[:-prefix_words], words.bounds[prefix_words:]
    )
    sort_keys = (prefix_hashes >> 33 << 32).view(np.int64) | np.arange(
        len(prefix_hashes)
    )
    text_idx, window_idx = spread(np.maximum(words.counts - window + 1, 0))
    start = words.first[text_idx] + window_idx
    minimizer_pos = (
        _sliding_minimum(sort_keys, window - prefix_words + 1)[start] & 0xFFFFFFFF
    )
    run_starts = np.flatnonzero(np.diff(minimizer_pos, prepend=-1))
    return build_struct_lists(
        np.bincount(text_idx[run_starts], minlength=len(texts)),
        prefix=prefix_hashes[minimizer_pos[run_starts]].view(np.int64),
        first=window_idx[run_starts].astype(np.int32),
        windows=np.diff(run_starts, append=len(minimizer_pos)).astype(np.int32),
        lead=(minimizer_pos - start)[run_starts].astype(np.int32),
    )


class _CompactTrie:
    """A compact trie of word paths, stored as the leaf order and a longest common prefix (LCP) array.

    An internal node is a run of adjacent leaves whose LCP is at least the node's depth (Abouelhoda et al.,
    "Replacing suffix trees with enhanced suffix arrays", 2004).
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
    ):
        steps = np.arange(lengths.max() + 1)
        paths = words.take(starts[:, None] + direction * steps, mode="clip")
        paths[steps >= lengths[:, None]] = _NO_WORD
        leaf_order = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        paths = paths[leaf_order]
        self._parting = np.argmax(
            (paths[1:] != paths[:-1]) | (paths[1:] == _NO_WORD), axis=1
        )
        self._rank = np.argsort(leaf_order)

    def parent_depths(self) -> np.ndarray:
        """Return the depth of the deepest internal node above each path's leaf."""
        return np.maximum(np.append(0, self._parting), np.append(self._parting, 0))[
            self._rank
        ]

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return an id for the shallowest node on each path whose depth is at least `depth`."""
        return sizes_to_offsets(self._parting < depth)[self._rank]


def find_repeated_spans(
    fragments: pa.Array, lead: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets covered by repeated windows in each fragment; the end is 0 if none.

    An internal node is a right-maximal repeat. A second trie, built from the words before each suffix,
    gives how far the repeat extends to the left and therefore whether it spans a full window. Words are
    compared by value, not by hash.
    """
    word_lists = pc.split_pattern(fragments, " ")
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    starts = offsets[:-1] + lead
    suffix_trie = _CompactTrie(word_ids, starts, offsets[1:] - starts, 1)
    left_trie = _CompactTrie(word_ids, starts - 1, lead, -1)
    parent_depth = suffix_trie.parent_depths()

    span_start = np.zeros_like(lead)
    span_end = np.zeros_like(lead)
    for left_depth in range(lead.max() + 1):
        right_depth = window - left_depth
        candidates = np.flatnonzero(
            (parent_depth >= right_depth) & (lead >= left_depth)
        )
        window_keys = (
            suffix_trie.nodes_at(right_depth)[candidates] * len(lead)
            + left_trie.nodes_at(left_depth)[candidates]
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        matches = candidates[counts[inverse] > 1]
        span_start[matches], span_end[matches] = lead[matches] - left_depth, np.maximum(
            span_end[matches], lead[matches] + right_depth
        )
    return span_start, span_end
