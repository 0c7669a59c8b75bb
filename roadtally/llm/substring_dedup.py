"""Substring deduplication: remove every long word sequence that occurs more than once in a corpus.

The full suffix tree is never built. It is partitioned by variable-length prefixes into subtrees that
fit in memory (Mansour et al., "ERA", 2011), which are built in parallel:

1. Sample about one in thirteen suffixes to represent the surrounding windows (see `suffix_trees`).
2. Count their minimum-length prefixes. A suffix with a unique prefix cannot be under a deep internal
   node, so most of the text is filtered out here.
3. Extend prefixes that have too many suffixes until their groups are small enough.
4. Build each group's subtree and read the repeats from its deep internal nodes.
5. Merge each document's repeats into maximal spans and remove them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm import suffix_trees
from roadtally.llm.batches import build_struct_lists, map_texts, chunk_texts
from roadtally.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    no_broadcast,
    unwrap_row,
    join_document_facts,
    join_totals,
)
from roadtally.llm.text_arrays import Words
from roadtally.workspace import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

WINDOW_WORDS = 35
GROUP_SIZE = 2048

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "first"]
_FRAGMENTS_SCHEMA = "key_id bigint, key_check int, first int, windows int, lead int, crowded boolean, words string"
_SPANS_SCHEMA = "key_id bigint, key_check int, start int, end int"
_DEDUP_RESULT_SCHEMA = "struct<words: bigint, repeats: array<struct<start: bigint, end: bigint>>, text: string>"
_FRAGMENT_BATCH_SIZE = 16_384


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in chunk_texts(batch["text"])
    ):
        words = Words(docs["text"])
        joined = words.joined.tobytes()
        doc_idx = np.repeat(np.arange(len(docs)), docs["suffixes"].value_lengths())
        suffixes = pa.RecordBatch.from_struct_array(docs["suffixes"].flatten())
        start = words.first[doc_idx] + suffixes["first"].to_numpy()
        stop = start + suffixes["windows"].to_numpy() + window - 1
        for chunk in (
            slice(offset, offset + _FRAGMENT_BATCH_SIZE)
            for offset in range(0, len(doc_idx), _FRAGMENT_BATCH_SIZE)
        ):
            texts = pa.array(
                [joined[a:b] for a, b in words.byte_ranges(start[chunk], stop[chunk])],
                pa.string(),
            )
            columns = [
                *docs.select(DOC_KEY_COLUMNS).take(doc_idx[chunk]).columns,
                *suffixes[chunk].columns,
                texts,
            ]
            yield pa.record_batch(
                columns, [*DOC_KEY_COLUMNS, *suffixes.column_names, "words"]
            )


def _find_shared_fragments(
    docs: DataFrame, window: int, prefix_words: int, group_size: int
) -> DataFrame:
    """Return the fragments of suffixes with a non-unique prefix, flagged `crowded` if its count exceeds `group_size`."""
    choose_fn = partial(
        suffix_trees.choose_suffixes, window=window, prefix_words=prefix_words
    )
    texts_df = docs.select(*document_key(), F.make_valid_utf8("text").alias("text"))
    suffixes_df = materialize(
        texts_df.select(
            *DOC_KEY_COLUMNS,
            F.inline(map_texts(choose_fn, suffix_trees.SUFFIXES_SCHEMA, F.col("text"))),
        )
    )
    prefix_counts_df = suffixes_df.groupBy("prefix").count().filter(F.col("count") > 1)
    shared_prefixes_df = materialize(
        prefix_counts_df.select(
            "prefix", (F.col("count") > group_size).alias("crowded")
        )
    )
    candidates_df = materialize(
        join_totals(suffixes_df, shared_prefixes_df, "prefix")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("first", "windows", "lead", "crowded")).alias(
                "suffixes"
            )
        )
    )
    extract_fn = partial(_extract_fragments, window=window)
    return materialize(
        texts_df.join(no_broadcast(candidates_df), DOC_KEY_COLUMNS).mapInArrow(
            extract_fn, _FRAGMENTS_SCHEMA
        )
    )


def _with_prefix_group(fragments_df: DataFrame, prefix_words: int) -> DataFrame:
    prefix = F.expr(
        f"substring_index(substring_index(words, ' ', lead + {prefix_words}), ' ', -{prefix_words})"
    )
    return fragments_df.select(
        *_POSITION_COLUMNS,
        "windows",
        "lead",
        "words",
        F.xxhash64(prefix).alias("group"),
    )


def _split_fragments(fragments_df: DataFrame, shift: int, window: int) -> DataFrame:
    """Reassign windows that start at least `shift` words before their suffix to the suffix `shift` words earlier.

    The windows of each resulting suffix overlap in more words, which allows a longer prefix.
    """
    lead, windows = F.col("lead"), F.col("windows")
    num_shifted = F.least(F.greatest(lead - shift + 1, F.lit(0)), windows)

    def build_subfragment(
        offset: Column, num_windows: Column, new_lead: Column
    ) -> Column:
        words = F.array_join(
            F.slice(F.split("words", " "), offset + 1, num_windows + window - 1), " "
        )
        first = (F.col("first") + offset).alias("first")
        return F.struct(
            first,
            num_windows.alias("windows"),
            new_lead.alias("lead"),
            words.alias("words"),
        )

    subfragments = F.array(
        build_subfragment(F.lit(0), num_shifted, lead - shift),
        build_subfragment(num_shifted, windows - num_shifted, lead - num_shifted),
    )
    return fragments_df.select(*DOC_KEY_COLUMNS, F.inline(subfragments)).filter(
        windows > 0
    )


def _deduplicate_fragments(skewed_df: DataFrame) -> DataFrame:
    """Return distinct fragments. Those that had duplicates get a null position and are kept only for comparison."""
    position_columns = [
        F.when(F.count("*") == 1, F.min(name)).alias(name) for name in _POSITION_COLUMNS
    ]
    return skewed_df.groupBy("words", "windows", "lead").agg(*position_columns)


def _split_skewed_groups(
    distinct_df: DataFrame, window: int, prefix_words: int, group_size: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split oversized groups by extending their prefixes.

    Return the fragments in groups of at most `group_size`, and those whose group is still oversized
    when the prefix spans a full window, which makes that window a repeat.
    """
    small_group_dfs = []
    while True:
        grouped_df = _with_prefix_group(distinct_df, prefix_words)
        sizes_df = grouped_df.groupBy("group").count()
        oversized_df, metrics = materialize_with_metrics(
            sizes_df.filter(F.col("count") > group_size), groups=F.count("*")
        )
        if not metrics["groups"]:
            return [*small_group_dfs, grouped_df], []
        small_group_dfs.append(grouped_df.join(oversized_df, "group", "anti"))
        remaining_df = grouped_df.join(oversized_df, "group", "semi")
        if prefix_words == window:
            return small_group_dfs, [remaining_df]
        shift = (window - prefix_words + 2) // 2
        distinct_df = materialize(_split_fragments(remaining_df, shift, window))
        prefix_words = window - shift + 1


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `group` so that no group is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        groups = rows["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def _search_subtrees(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_group(batches):
        start, end = suffix_trees.find_repeated_spans(
            rows["words"], rows["lead"].to_numpy(), window
        )
        doc_offsets = [
            pc.add(rows["first"], fragment_offset) for fragment_offset in (start, end)
        ]
        yield pa.record_batch(
            [*rows.select(DOC_KEY_COLUMNS).columns, *doc_offsets],
            [*DOC_KEY_COLUMNS, "start", "end"],
        ).filter(end > 0)


def _find_repeat_spans(docs: DataFrame, window: int, group_size: int) -> DataFrame:
    """Return each document's weighted spans as `claims`. A word is repeated if its total span weight is positive.

    Identical fragments end at the same full-depth node, so they need no tree search. To avoid a join,
    every `crowded` fragment is emitted in full with weight 1, and those that turn out to be unique are
    canceled out with weight -1.
    """
    prefix_words = max(1, window // 3)
    fragments_df = _find_shared_fragments(docs, window, prefix_words, group_size)
    skewed_df = fragments_df.filter("crowded")
    distinct_df, metrics = materialize_with_metrics(
        _deduplicate_fragments(skewed_df), fragments=F.count("*")
    )
    small_group_dfs, full_window_dfs = (
        _split_skewed_groups(distinct_df, window, prefix_words, group_size)
        if metrics["fragments"]
        else ([], [])
    )
    tree_spans_df = (
        reduce(
            DataFrame.unionByName,
            small_group_dfs,
            _with_prefix_group(fragments_df.filter(~F.col("crowded")), prefix_words),
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_search_subtrees, window=window), _SPANS_SCHEMA)
    )

    def to_weighted_spans(df: DataFrame, weight: int) -> DataFrame:
        return df.select(
            *_POSITION_COLUMNS,
            F.col("first") + F.col("windows") + window - 1,
            F.lit(weight),
        )

    fragment_span_dfs = [
        to_weighted_spans(skewed_df, 1),
        to_weighted_spans(distinct_df, -1),
        *(to_weighted_spans(df, 2) for df in full_window_dfs),
    ]
    spans_df = reduce(
        DataFrame.union, fragment_span_dfs, tree_spans_df.withColumn("weight", F.lit(2))
    ).dropna()
    return spans_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end", "weight")).alias("claims")
    )


def _merge_repeat_spans(claims: pa.StructArray, num_words: int) -> np.ndarray:
    """Return a (start, exclusive end) row for each run of words with a positive total weight."""
    start, end, weight = (field.to_numpy() for field in claims.flatten())
    total_weight = np.cumsum(
        np.bincount(start, weight, num_words + 1)
        - np.bincount(end, weight, num_words + 1)
    )
    return np.flatnonzero(np.diff(total_weight > 0, prepend=False)).reshape(-1, 2)


def _remove_repeats(texts: pa.Array, claims: pa.Array) -> pa.Array:
    """Return each text's word count, repeated spans and cleaned text, which is null where `claims` is null."""
    words = Words(texts)
    cleaned_texts = [None] * len(texts)
    repeats = [np.empty((0, 2), int)] * len(texts)
    for row in np.flatnonzero(claims.is_valid()):
        repeats[row] = _merge_repeat_spans(claims[row].values, words.counts[row])
        source, (starts, ends) = (
            texts[row].as_buffer().to_pybytes(),
            words.source_offsets(row)[repeats[row]].T,
        )
        cleaned_texts[row] = b"".join(
            source[a:b] for a, b in zip([0, *ends], [*starts, len(source)])
        )
    start, end = np.concatenate(repeats).T
    span_lists = build_struct_lists(
        np.array([len(spans) for spans in repeats]), start=start, end=end
    )
    return pa.StructArray.from_arrays(
        [words.counts, span_lists, pa.array(cleaned_texts, pa.string())],
        ["words", "repeats", "text"],
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove repeated passages from `text` and add `n_words` (before removal), `n_removed` and `repeats`.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of `window`
    consecutive words that also occur at any other position in the input, including in the same text.
    All occurrences are removed. `repeats` lists the `start` and exclusive `end` of each removed span as
    zero-based word offsets. Whitespace after a removed word is removed too; all other whitespace is kept.

    Every row counts as an occurrence regardless of its id, so duplicate rows with at least `window` words
    are emptied. Null, empty and shorter texts are unchanged. Existing columns with the output names are
    overwritten. Empty input returns an empty result. `group_size`, the maximum number of suffixes per
    subtree, only affects performance.
    """
    if window < 1 or group_size < 1:
        raise ValueError("a window and a group must each hold at least one")
    with eager_shuffle_cleanup(docs.sparkSession):
        spans_df = materialize(_find_repeat_spans(docs, window, group_size))
    repeats = F.col("cut.repeats")
    return unwrap_row(
        join_document_facts(docs, spans_df).withColumn(
            "cut",
            map_texts(
                _remove_repeats,
                _DEDUP_RESULT_SCHEMA,
                F.col("row.text"),
                F.col("claims"),
            ),
        ),
        text=F.coalesce("cut.text", "row.text"),
        n_words=F.col("cut.words"),
        n_removed=F.aggregate(
            repeats,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        repeats=repeats,
    )
