"""Weighted lexicon matching with homoglyph and leetspeak normalization."""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from roadtally.llm.text_arrays import SPACE, Letters, build_letter_table

# Upper- and lowercase homoglyphs of each Latin letter: Cyrillic first, then Greek.
_HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвΒβ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НнһΗ",
    "i": "ІіΙι",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they represent.
_LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}

# Smoothing term added to the word count, so one match does not weigh fifty times more in a very short text.
PRIOR_WORDS = 100


@cache
def _build_latin_table() -> np.ndarray:
    glyph_to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def normalize_char(char: str) -> str:
        normalized = unicodedata.normalize("NFKC", char)
        normalized = normalized if len(normalized) == 1 else char
        return glyph_to_latin.get(normalized) or normalized.lower()[0]

    return build_letter_table(normalize_char, also_keep="".join(_LEET_SYMBOLS))


def _decode_leetspeak(codes: np.ndarray) -> None:
    """Decode digits next to a letter and symbols inside a word, in place. Standalone numbers are unchanged."""
    leet_table = np.zeros(ord("A"), np.uint32)
    for leet_char, letter in (_LEET_DIGITS | _LEET_SYMBOLS).items():
        leet_table[ord(leet_char)] = ord(letter)
    positions = np.flatnonzero((codes > SPACE) & (codes < ord("A")))
    is_run_start = np.diff(positions, prepend=-1) > 1
    is_run_end = np.diff(positions, append=len(codes) + 1) > 1
    run_idx = np.cumsum(is_run_start) - 1
    follows_letter = codes[positions[is_run_start] - 1][run_idx] != SPACE
    precedes_letter = codes[positions[is_run_end] + 1][run_idx] != SPACE

    raw_codes = codes[positions]
    is_symbol = np.isin(raw_codes, [ord(symbol) for symbol in _LEET_SYMBOLS])
    is_in_word = precedes_letter & (follows_letter | (raw_codes == ord("$")))
    is_letter = np.where(is_symbol, is_in_word, follows_letter | precedes_letter) & (
        leet_table[raw_codes] > 0
    )
    codes[positions] = np.where(
        is_letter, leet_table[raw_codes], np.where(is_symbol, SPACE, raw_codes)
    )


def _normalize_texts(texts: pa.Array) -> Letters:
    letters = Letters.of(texts, _build_latin_table())
    _decode_leetspeak(letters.codes)
    return letters.squeezed()[0]


def fold(texts: pa.Array) -> pa.Array:
    """Normalize texts for lexicon matching: deobfuscated lowercase words separated by single spaces."""
    normalized = _normalize_texts(texts)
    bounds = normalized.bounds.tolist()
    return pa.array(
        [normalized.string(*span).strip(" ") for span in zip(bounds, bounds[1:])],
        pa.string(),
    )


@dataclass(frozen=True)
class Lexicon:
    """Terms with non-negative weights, plus exception phrases within which matches are ignored.

    A term is a word, a phrase, or a prefix ending in `*`. If several terms normalize to the same
    string, the first takes precedence.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self):
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError(
                "weights cannot be negative; list harmless uses as exceptions"
            )

    @cached_property
    def _automaton(self) -> tuple[ahocorasick.Automaton, np.ndarray]:
        """The Aho-Corasick automaton and pattern lengths. Automaton values index the terms, then the exceptions."""
        entries = [*self.weights, *self.exceptions]
        normalized = fold(pa.array(entries, pa.string())).to_pylist()
        patterns = [
            f" {words}" if entry.endswith("*") else f" {words} "
            for entry, words in zip(entries, normalized)
        ]
        term_ids = range(len(self.weights))
        exception_ids = range(len(self.weights), len(entries))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # "1" decodes to "i" but may stand for "l", so add both spellings. Later entries overwrite earlier ones.
        for spelling in ("i", "l"):
            for entry_id in chain(reversed(term_ids), exception_ids):
                if normalized[entry_id]:
                    automaton.add_word(
                        patterns[entry_id].replace("l", spelling), entry_id
                    )
        automaton.make_automaton()
        return automaton, np.array([len(pattern) for pattern in patterns], np.int64)

    @cached_property
    def _weight_array(self) -> np.ndarray:
        return np.array(list(self.weights.values()), float)

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and term index of each match outside an exception, and each text's word count."""
        normalized = _normalize_texts(texts)
        automaton, lengths = self._automaton
        raw_matches = automaton.iter(normalized.string()) if len(automaton) else ()
        ends, entry_ids = (
            np.fromiter(chain.from_iterable(raw_matches), np.int64).reshape(-1, 2).T
        )
        is_term = entry_ids < len(self.weights)
        order = np.lexsort((is_term, ends - lengths[entry_ids]))
        ends = ends[order]
        entry_ids = entry_ids[order]
        is_term = is_term[order]
        max_exception_end = np.maximum.accumulate(np.where(is_term, -1, ends))
        is_valid = ends > max_exception_end
        cumulative_spaces = np.searchsorted(
            np.flatnonzero(normalized.codes == SPACE), normalized.bounds
        )
        return (
            normalized.text_at(ends[is_valid]),
            entry_ids[is_valid],
            np.diff(cumulative_spaces) - 1,
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text as d / (1 + d), where d is its total matched weight per hundred words."""
        text_idx, term_ids, word_counts = self.matches(texts)
        density = np.bincount(
            text_idx, self._weight_array[term_ids], len(texts)
        ) * per_hundred_words(word_counts)
        return pa.array(density / (1 + density))


def per_hundred_words(word_counts: np.ndarray) -> np.ndarray:
    """Return the factors that scale match counts to smoothed rates per hundred words."""
    return 100 / (word_counts + PRIOR_WORDS)
