"""Benchmark decontamination: detect test items in training documents using fuzzy matching.

Texts are normalized before comparison: only letters and digits are kept, case and accents are
ignored, and separators between words collapse to one space. The search runs map-side during the
corpus scan, so it needs no document shuffle and duplicate documents cause no skew.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from roadtally.llm.batches import map_texts
from roadtally.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    unwrap_row,
    join_document_facts,
)
from roadtally.llm.edit_search import PieceIndex, find_closest_substring
from roadtally.llm.text_arrays import Letters, build_letter_table
from roadtally.workspace import materialize, materialize_with_metrics

_LEAKS_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("item_id", "line", "distance", "start", "end")]
    )
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching test items against documents.

    `error_rate`: maximum edit distance, as a fraction of the passage length.
    `min_item_chars`: minimum item length. Null or shorter items, such as "yes", are not evidence
    of contamination and never match.
    `min_line_chars`: minimum length for a single line of an item to count as a match, e.g. when a
    question is quoted without its answers. None matches whole items only.
    `block_chars`: maximum benchmark characters held by a task, unless a single item is longer. A
    larger benchmark requires one corpus scan per block; the result is the same.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    min_line_chars: int | None = 50
    block_chars: int = 4_000_000

    def __post_init__(self):
        if not 0 <= self.error_rate < 0.5:
            raise ValueError("the error rate must be at least 0 and below 0.5")


@cache
def _build_normalization_table() -> np.ndarray:
    def normalize_char(char: str) -> str:
        base = "".join(
            part
            for part in unicodedata.normalize("NFKD", char)
            if not unicodedata.combining(part)
        )
        return (base if len(base) == 1 else char).casefold()[0]

    return build_letter_table(normalize_char)


class _BenchmarkBlock:
    """Search index for a block of test items. Each item is tried in full first, then by its long lines."""

    def __init__(self, items: list[tuple[int | None, str]], config: MatchConfig):
        passages = []
        for item_idx, (item_id, text) in enumerate(items):
            passages.append((text, config.min_item_chars, (item_idx, item_id, None)))
            if config.min_line_chars is not None and "\n" in text:
                lines = enumerate(text.split("\n"))
                passages += [
                    (line, config.min_line_chars, (item_idx, item_id, line_idx))
                    for line_idx, line in lines
                ]
        texts = pa.array([text for text, _, _ in passages], pa.string())
        normalized, _ = Letters.of(texts, _build_normalization_table()).squeezed()
        starts, lengths = normalized.bounds[:-1] + 1, np.diff(normalized.bounds) - 2
        eligible = np.flatnonzero(
            lengths >= [max(1, min_chars) for _, min_chars, _ in passages]
        )
        starts, lengths = starts[eligible], lengths[eligible]

        self._sources = [passages[passage_idx][2] for passage_idx in eligible]
        self._patterns = [
            normalized.string(start, start + length)
            for start, length in zip(starts, lengths)
        ]
        self._budgets = (lengths * config.error_rate + 1e-9).astype(np.int64)
        self._index = (
            PieceIndex(normalized.codes, starts, lengths, self._budgets)
            if len(eligible)
            else None
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        source = Letters.of(texts, _build_normalization_table())
        normalized, source_positions = source.squeezed()
        leaks = [{} for _ in range(len(texts))]
        for (text_idx, passage_idx), ranges in (
            self._index.regions(normalized) if self._index else {}
        ).items():
            item_idx, item_id, line_idx = self._sources[passage_idx]
            if item_idx in leaks[text_idx]:
                continue
            distance, start, end = min(
                self._closest(passage_idx, normalized, *region) for region in ranges
            )
            if distance <= self._budgets[passage_idx]:
                first, last = (
                    source_positions[[start, end - 1]] - source.bounds[text_idx] - 1
                )
                leaks[text_idx][item_idx] = (
                    item_id,
                    line_idx,
                    distance,
                    first,
                    last + 1,
                )
        return pa.array(
            [list(text_leaks.values()) for text_leaks in leaks], _LEAKS_TYPE
        )

    def _closest(
        self, passage_idx: int, normalized: Letters, start: int, stop: int
    ) -> tuple[int, int, int]:
        distance, begin, end = find_closest_substring(
            self._patterns[passage_idx], normalized.string(start, stop)
        )
        return distance, start + begin, start + end


def _search_block(block: Broadcast, texts: pa.Array) -> pa.Array:
    return block.value.leaks(texts)


class _Benchmark:
    """Deduplicated test items, materialized and broadcast in size-limited blocks."""

    def __init__(self, benchmark: DataFrame, config: MatchConfig):
        distinct_items = (
            benchmark.select(F.col("item_id").cast("long"), "text")
            .dropna(subset="text")
            .distinct()
        )
        self._items, metrics = materialize_with_metrics(
            distinct_items, chars=F.sum(F.length("text"))
        )
        self._matching = config
        self.is_one_block = (metrics["chars"] or 0) <= config.block_chars

    def _blocks(self) -> Iterator[list[tuple]]:
        block, num_chars = [], 0
        for item_id, text in self._items.toLocalIterator():
            if block and num_chars + len(text) > self._matching.block_chars:
                yield block
                block, num_chars = [], 0
            block.append((item_id, text))
            num_chars += len(text)
        yield block

    def searches(self) -> Iterator[Column]:
        """Yield one array column per block, listing that block's leaks in `text`."""
        for items in self._blocks():
            block = self._items.sparkSession.sparkContext.broadcast(
                _BenchmarkBlock(items, self._matching)
            )
            yield map_texts(
                partial(_search_block, block),
                from_arrow_type(_LEAKS_TYPE),
                F.col("text"),
            )

    def leaks(self, docs: DataFrame, *id_cols: Column | str) -> DataFrame:
        all_leaks = None
        for leaks_col in self.searches():
            block_leaks = materialize(docs.select(*id_cols, F.inline(leaks_col)))
            all_leaks = (
                block_leaks if all_leaks is None else all_leaks.union(block_leaks)
            )
        return all_leaks


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and test item (`item_id`, `text`) found anywhere in its text.

    The output columns are `doc_id`, `item_id`, `line`, the edit `distance` of the closest match, and
    its `start` and exclusive `end` as code point offsets in the document. Ties go to the first match.
    `line` is null if the whole item matched, otherwise the 0-based index of its first matching line.

    Null and empty texts never match on either side. Null ids are passed through. Duplicate documents
    are each reported, while duplicate items are reported once. Other columns are not read. The result
    is empty if either input is empty.
    """
    return _Benchmark(benchmark, config).leaks(docs, "doc_id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose own text has a `find_leaks` match. Other rows, including duplicates and nulls, are unchanged."""
    items = _Benchmark(benchmark, config)
    if items.is_one_block:
        (leaks_col,) = items.searches()
        return docs.where(F.size(leaks_col) == 0)
    return unwrap_row(
        join_document_facts(
            docs, items.leaks(docs, *document_key()).select(DOC_KEY_COLUMNS), "anti"
        )
    )
