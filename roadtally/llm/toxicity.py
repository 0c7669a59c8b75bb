"""Score toxicity with a weighted lexicon, and learn that lexicon from labelled documents."""

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import build_struct_lists, map_texts
from roadtally.llm.fingerprints import sketch
from roadtally.llm.lexicon import Lexicon, fold, per_hundred_words
from roadtally.operators.skew import top_n_per_group
from roadtally.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

THRESHOLD = 0.7
MAX_EXAMPLES = 10_000
# The lexicon is broadcast to every task. Exceeding this limit raises an error rather than truncating.
MAX_TERMS = 500_000
# Allowlist of common phrases in which an offensive word is harmless.
EXCEPTIONS = (
    "bastard file",
    "blue tit",
    "chicken breast",
    "clown fish",
    "dumb waiter",
    "fool proof",
    "garbage collection",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pussy willow",
    "soap scum",
    "trash can",
)

# Allowed stem lengths, and the minimum number of distinct words a stem must match.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MIN_STEM_WORDS = 3
# A candidate term must be this many times more frequent in toxic text, and statistically significant.
_MIN_RATE_RATIO = 4.0
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
# Baseline odds that a text with no matching terms is toxic. This lets the fit tolerate label noise.
_BASE_ODDS = 0.01
_PENALTY = 0.003
_FIT_STEPS = 100
# Cap on the median odds of toxic texts. Without it, noise-free labels would keep inflating the weights
# until a single offensive word flagged a long text.
_TYPICAL_ODDS = 20.0
_MIN_WEIGHT = 0.001


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Return a score from 0 to 1 that increases with the matched term weight per word of the full text."""
    if len(lexicon.weights) > MAX_TERMS:
        raise ValueError(f"a lexicon may have {MAX_TERMS} terms at most")
    if not lexicon.weights:
        log.warning(
            "The lexicon has no terms, so every text scores 0. Label more documents or supply a lexicon."
        )
    return map_texts(
        partial(_score_texts, SparkSession.active().sparkContext.broadcast(lexicon)),
        "double",
        text,
    )


def _score_texts(lexicon: Broadcast, texts: pa.Array) -> pa.Array:
    return lexicon.value.scores(texts)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` to every row, without a shuffle.

    Only the text is read, so rows with null ids and duplicate rows are scored normally. Null or empty
    text scores 0. An existing `score` column is overwritten, and empty input returns an empty result.
    """
    return docs.withColumn("score", toxicity(F.col("text"), lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold` unchanged, including those with null or empty text."""
    return docs.filter(toxicity(F.col("text"), lexicon) < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents per class and return their `toxic` label and normalized `text`.

    Texts with the same minimum shingle hash are likely near-duplicates, so only one per class is kept.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    toxic, clean = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for label in (True, False)
    )
    sampled = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    texts = top_n_per_group(sampled, ["doc_id"], [F.desc("text")], 1).withColumn(
        "family", sketch(F.col("text"), size=1)
    )
    deduplicated = top_n_per_group(texts, ["toxic", "family"], ["doc_id"], 1)
    return materialize(
        deduplicated.select(
            "toxic", map_texts(fold, "string", F.col("text")).alias("text")
        )
    )


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems overrepresented in toxic examples, counting each word once per text."""
    word_counts, totals = materialize_with_metrics(
        examples.select(
            "toxic", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
        )
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        ),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not (totals["toxic"] and totals["clean"]):
        return []
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    stems = [
        F.when(F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    term_counts = (
        word_counts.select(
            F.explode(F.array_compact(F.array(word, *stems))).alias("term"),
            word,
            toxic,
            clean,
        )
        .groupBy("term")
        .agg(F.sum(toxic), F.sum(clean), F.count("*"), F.min(word))
        .toDF("term", "toxic", "clean", "words", "first_word")
    )

    def llr_component(count: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / sum(totals.values()))
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0)

    # Among stems that match the same words, keep the longest: it is the least likely to cause false positives.
    significant_terms = (
        term_counts.filter(
            toxic / totals["toxic"] >= _MIN_RATE_RATIO * clean / totals["clean"]
        )
        .filter(
            llr_component(toxic, totals["toxic"])
            + llr_component(clean, totals["clean"])
            >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        .filter((F.col("words") >= _MIN_STEM_WORDS) | ~F.col("term").endswith("*"))
        .groupBy("words", "first_word")
        .agg(F.max_by("term", F.length("term")).alias("term"))
    )
    candidates = (
        significant_terms.select("term")
        .limit(MAX_TERMS + 1)
        .toArrow()["term"]
        .to_pylist()
    )
    if len(candidates) > MAX_TERMS:
        raise ValueError(
            f"over {MAX_TERMS} terms tell the labels apart; learn from fewer examples"
        )
    return sorted(candidates)


def _compute_term_frequencies(lexicon: Broadcast, texts: pa.Array) -> pa.Array:
    text_idx, term_idx, word_counts = lexicon.value.matches(texts)
    (text_idx, term_idx), counts = np.unique(
        [text_idx, term_idx], axis=1, return_counts=True
    )
    frequencies = counts * per_hundred_words(word_counts)[text_idx]
    return build_struct_lists(
        np.bincount(text_idx, minlength=len(texts)), term=term_idx, amount=frequencies
    )


def _fit_term_weights(
    example_idx: np.ndarray, term: np.ndarray, amount: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Fit term weights by penalized maximum likelihood, with a text's odds linear in its term frequencies.

    A term gains weight only from toxic examples that other terms do not explain, so a word that merely
    co-occurs with toxic terms gets little weight. Multiplicative updates keep the weights non-negative.
    """

    def weighted_sums(weights: np.ndarray) -> np.ndarray:
        return np.bincount(example_idx, amount * weights[term], len(is_toxic))

    weights = np.ones(term.max() + 1)
    for _ in range(_FIT_STEPS):
        odds = _BASE_ODDS + weighted_sums(weights)
        gain = np.bincount(term, amount * (is_toxic / odds / (1 + odds))[example_idx])
        cost = np.bincount(
            term, amount * (~is_toxic / (1 + odds))[example_idx]
        ) + _PENALTY * (1 + weights)
        weights *= np.sqrt(gain / cost)
    return weights / max(1, np.median(weighted_sums(weights)[is_toxic]) / _TYPICAL_ODDS)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn the words and stems, in any language, that predict `toxic` = 1 in `labels` (`doc_id`, `toxic`).

    Trains on at most `max_examples` full documents per class, sampled by a hash of their ids.
    Near-duplicates are approximately deduplicated, and duplicate ids keep the text that sorts last. Null
    labels and labels with no matching document are ignored, and conflicting labels resolve to toxic.
    Unless both classes have examples, the lexicon is empty and scores every text 0.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    terms = _select_candidate_terms(examples)
    unweighted_lexicon = docs.sparkSession.sparkContext.broadcast(
        Lexicon(dict.fromkeys(terms, 1.0), exceptions)
    )
    term_frequencies = map_texts(
        partial(_compute_term_frequencies, unweighted_lexicon),
        "array<struct<term: bigint, amount: double>>",
        F.col("text"),
    )
    is_toxic, matches = (
        column.combine_chunks()
        for column in examples.select("toxic", term_frequencies).toArrow().columns
    )
    term_idx, frequencies = (field.to_numpy() for field in matches.flatten().flatten())
    if not len(term_idx):
        return Lexicon({}, exceptions)
    weights = _fit_term_weights(
        matches.value_parent_indices().to_numpy(),
        term_idx,
        frequencies,
        is_toxic.to_numpy(zero_copy_only=False),
    )
    pruned_weights = {
        term: weight
        for term, weight in zip(terms, weights.round(6).tolist())
        if weight >= _MIN_WEIGHT
    }
    return Lexicon(pruned_weights, exceptions)


def lexicon_to_df(spark: SparkSession, lexicon: Lexicon) -> DataFrame:
    """Convert a lexicon to `term` and `weight` rows for storage, review and editing. Exceptions get a null weight."""
    entries = [*lexicon.weights.items(), *dict.fromkeys(lexicon.exceptions).items()]
    row_type = pa.struct([("term", pa.string()), ("weight", pa.float64())])
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(entries, row_type))
    )


def read_lexicon(terms: DataFrame) -> Lexicon:
    """Load a lexicon from a table of `term` and `weight`, where a null weight marks an exception phrase.

    Duplicate terms keep their maximum weight. Null terms and other columns are ignored, and empty input
    returns an empty lexicon. A negative weight or more than `MAX_TERMS` entries raises an error.
    """
    entries = (
        terms.dropna(subset="term")
        .groupBy("term", F.isnull("weight"))
        .agg(F.max(F.col("weight").cast("double")))
        .take(MAX_TERMS + 1)
    )
    if len(entries) > MAX_TERMS:
        raise ValueError(f"a lexicon may have {MAX_TERMS} terms at most")
    weights = {
        term: weight
        for term, is_exception, weight in sorted(entries)
        if not is_exception
    }
    return Lexicon(
        weights, sorted(term for term, is_exception, _ in entries if is_exception)
    )
