"""Joins and per-group operations that handle data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.workspace import materialize_with_metrics

# Maximum size of a table broadcast to the executors.
BROADCAST_THRESHOLD_BYTES = 64 * 1024**2
# A key is hot if it accounts for at least this fraction of a table's rows.
HOT_KEY_SHARE = 0.005
# A single task can sort this many narrow rows in well under a second.
TASK_ROWS = 200_000


def _get_salt_count(df: DataFrame) -> int:
    """Return enough salts to spread one key across all shuffle partitions, allowing for hash collisions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 200 values of `key` that each account for roughly `HOT_KEY_SHARE` of the rows or more.

    Scans the column once, in bounded memory and without shuffling it. The result only affects how
    work is distributed, so an approximation is sufficient.
    """
    top_k = F.expr(f"approx_top_k(`{key}`, {int(1 / HOT_KEY_SHARE)})")
    key_counts, total_count = df.select(key).dropna().agg(top_k, F.count("*")).first()
    return sorted(
        value for value, count in key_counts if count >= HOT_KEY_SHARE * total_count
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting `hot_keys` to spread them across all shuffle partitions.

    Only the dimension rows for hot keys are replicated. The salt is a hash of a row's content and
    its input partition ID, so even exact duplicates are spread out. It is deterministic across task
    retries as long as `facts` is partitioned deterministically, as scans and aggregates are.
    """
    if not hot_keys:
        return facts.join(dimension, key, how)
    salt_count = F.when(F.col(key).isin(*hot_keys), _get_salt_count(facts)).otherwise(1)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), salt_count).cast(
        "int"
    )
    replicated_df = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        facts.withColumn("salt", salt)
        .join(replicated_df, [key, "salt"], how)
        .drop("salt")
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join for facts that cannot be pre-aggregated.

    The dimension is broadcast if its measured size is at most `BROADCAST_THRESHOLD_BYTES`, which
    avoids shuffling the facts. If it is larger, or the session disables broadcasts, hot keys are
    salted instead. Streaming facts are not salted because their keys are not known in advance.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*dimension.columns)))
    dimension, metrics = materialize_with_metrics(
        dimension, size=F.coalesce(F.sum(row_bytes), F.lit(0))
    )
    broadcast_disabled = facts.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if metrics["size"] <= BROADCAST_THRESHOLD_BYTES and not broadcast_disabled:
        return facts.join(F.broadcast(dimension), key, how)
    return salted_join(
        facts,
        dimension,
        key,
        [] if facts.isStreaming else find_hot_keys(facts, key),
        how,
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str | None,
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without processing a whole group in one task.

    Each entry in `aggs` pairs a function that supports two-phase aggregation (`sum`, `min` or `max`)
    with its input. Groups are salted by a hash of `salt_by`, and only the partial aggregates are
    combined. Pass None for a table known to have at most about `TASK_ROWS` groups; the aggregates
    are then broadcast.
    """
    agg_exprs = [agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()]
    if salt_by is None:
        return df.join(F.broadcast(df.groupBy(key).agg(*agg_exprs)), key)
    group_window = Window.partitionBy(key)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), _get_salt_count(df)))
    totals_df = (
        salted_df.groupBy(key, "salt")
        .agg(*agg_exprs)
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
    )
    return salted_df.join(totals_df, [key, "salt"]).drop("salt")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark applies limits up to `spark.sql.optimizer.windowGroupLimitThreshold` in every map task
    before the shuffle, so a large group is not shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest row per key by `order_by`, with nulls lowest, plus any `extra_aggs`.

    Uses an aggregate rather than a window, so each map task shuffles only one row per key.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max(F.struct(*order_by, *other_columns)).alias("winner")
    aggregated_df = df.groupBy(*keys).agg(max_row, *extra_aggs)
    output_columns = [name if name in keys else f"winner.{name}" for name in df.columns]
    return aggregated_df.select(
        *output_columns, *aggregated_df.columns[len(keys) + 1 :]
    )
