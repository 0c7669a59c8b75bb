"""Batch tokenization with a cache, so that each distinct word is tokenized only once."""

import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadtally.llm.batches import sizes_to_offsets
from roadtally.llm.text_arrays import SPACE

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Word cache capacity, at about 40 bytes per entry. Evicted words are simply tokenized again.
_REMEMBERED_WORDS = 2_000_000
_STRINGS_AT_ONCE = 256
# Probe text that covers every kind of word boundary used in pre-tokenization.
_TRIAL_TEXT = "It's  a Trial, of 12.5 words.\n\tAnd   more...  café \n\n (end) "
# Delimits the words in a single tokenizer call. It is rare in real text and must encode to one token.
_SEPARATOR = " ♪"


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _build_list_array(counts: np.ndarray, ids: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), ids)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - ord(first) <= ord(last) - ord(first)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and the index of each text's first word.

    Texts are split before each run of spaces and before a comma or period that follows a word. Newlines
    become spaces and initial capitals are lowercased to reduce the number of distinct words.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1]).copy()
    data[data == ord("\n")] = SPACE
    is_initial_capital = (
        (data[:-2] == SPACE)
        & _in_char_range(data[1:-1], "A", "Z")
        & _in_char_range(data[2:], "a", "z")
    )
    data[1:-1][is_initial_capital] += ord("a") - ord("A")

    prev_byte, next_byte = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (next_byte == SPACE) & (prev_byte > SPACE)
    is_boundary[1:-1] |= (
        (next_byte == ord(".")) | (next_byte == ord(","))
    ) & _in_char_range(prev_byte, "a", "z")
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


class Encoder:
    """Encodes texts using a `tokenizers` file, which is read on the driver so executors need no copy.

    If a probe text shows that the tokenizer ignores case and whitespace and splits punctuation from
    letters, it runs only on uncached words. Otherwise it runs on whole texts. No special tokens are
    added and nothing is truncated.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        per_word_ids = self._each(
            [
                word.strip()
                for word in _pretokenize(pa.array([_TRIAL_TEXT]))[0].to_pylist()
            ]
        )
        return (
            per_word_ids.flatten() == self._each([_TRIAL_TEXT]).flatten()
            and len(self._separator) == 1
        )

    @cached_property
    def _separator(self) -> np.ndarray:
        return self._each([_SEPARATOR]).flatten().to_numpy()

    def _each(self, strings: list[str]) -> pa.Array:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return _build_list_array(
            np.array([len(ids) for ids in id_lists]),
            np.fromiter(chain.from_iterable(id_lists), np.uint32),
        )

    def _together(self, words: list[str]) -> pa.Array:
        """Encode words as one string for speed, falling back to `_each` if a word contains the separator token."""
        ids = (
            self._each([_SEPARATOR.join(f" {word}" for word in [*words, ""])])
            .flatten()
            .to_numpy()
        )
        separator_idx = np.flatnonzero(ids == self._separator[0])
        if len(separator_idx) != len(words):
            return self._each(words)
        return _build_list_array(
            np.diff(separator_idx, prepend=-1) - 1, np.delete(ids, separator_idx)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words via the cache. If the cache overflows, evict all other words."""
        input_idx = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(input_idx) + np.arange(len(new_words))
        new_ids = (
            self._together(list(batch))
            for batch in batched(new_words.to_pylist(), _STRINGS_AT_ONCE)
        )

        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        ids = self._known_ids.take(cache_idx)
        if len(self._known_words) > _REMEMBERED_WORDS:
            self._known_words, self._known_ids = words, ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._goes_by_words:
            words, text_offsets = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            text_offsets = np.arange(len(texts) + 1)
            ids = pa.concat_arrays([self._each([text.as_py()]) for text in texts])
        return (
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[text_offsets],
        )
