"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch is a uniform sample of the distinct shingles (Broder, "On the resemblance and
containment of documents", 1997). Every estimate is exact while the texts together have fewer than k
shingles, and beyond that has a standard error of 1 / sqrt(k) or less. Sketches can be compared and
merged if they were made with the same parameters. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.documents import WHITESPACE_PATTERN, let
from roadtally.operators.skew import top_n_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(
    text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sorted sketch of a whole text, which ignores case and the kind and amount of white space.

    A text of fewer words than a shingle is one shingle. A null or blank text has an empty sketch.
    """

    def shingle_hashes(words: Column) -> Column:
        starts = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda word, at: F.xxhash64(
                word, *(F.get(words, at + n) for n in range(1, shingle_words))
            ),
        )

    words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), f"{WHITESPACE_PATTERN}+"), ""
    )
    return _bottom_k(let(words, shingle_hashes), size)


def merge(first: Column, second: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of all shingles of two parts.

    For parts of one text that overlap by one word less than a shingle, it is that text's sketch.
    """
    return _bottom_k(F.concat(first, second), size)


def estimate_jaccard(first: Column, second: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated share of shingles that both texts have, of those that either has; 1 if none has any."""

    def shared_part(sample: Column) -> Column:
        in_both = F.array_intersect(sample, F.array_intersect(first, second))
        return F.when(F.size(sample) == 0, 1.0).otherwise(
            F.size(in_both) / F.size(sample)
        )

    return let(merge(first, second, size), shared_part)


def estimate_containment(
    part: Column, whole: Column, size: int = SKETCH_SIZE
) -> Column:
    """The estimated share of `part`'s shingles that `whole` has too; 1 if `part` has none.

    Only hashes in the range that `whole` samples can be judged, so the error grows as `part`
    gets smaller than `whole`. The result is null if there are none.
    """
    is_complete = F.size(whole) < size
    judged = F.filter(
        part, lambda value: is_complete | (value <= F.get(whole, size - 1))
    )
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(judged))
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def estimate_distinct_shingles(sampled: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles, from how little of the hash range the sketch covers."""
    covered = F.get(sampled, size - 1) / 2.0**64 + 0.5
    return F.when(F.size(sampled) < size, F.size(sampled)).otherwise(
        (size - 1) / covered
    )


def with_fingerprints(
    docs: DataFrame, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Every row with its `sketch` and its estimated `n_shingles`, without a shuffle.

    Only the text matters, so equal texts get equal sketches whatever their ids; a null or blank one
    gets an empty sketch. Columns of those two names are replaced, and no rows give no rows.
    """
    sketched = docs.withColumn("sketch", sketch(F.col("text"), size, shingle_words))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), size)
    )


def merge_sketches_by_key(
    parts: DataFrame, key: str, size: int = SKETCH_SIZE
) -> DataFrame:
    """One merged `sketch` for each value of `key`, null included: a book's chapters, say, or a source.

    Each task sends on at most `size` hashes of a key, however many parts the key has.
    """
    hashes = parts.select(
        F.col(key).alias("whole"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    smallest = top_n_per_group(
        hashes, ["whole"], [F.col("hash").asc_nulls_last()], size
    )
    return (
        smallest.groupBy("whole")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, "sketch")
    )


def sketch_to_hex(sampled: Column) -> Column:
    """A sketch as text, with 16 lower-case hexadecimal digits for each hash."""
    return F.lower(
        F.array_join(
            F.transform(sampled, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
