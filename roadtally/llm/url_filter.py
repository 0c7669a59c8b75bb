"""Filter URLs against allowlists and blocklists that are too large for a per-task hash table.

Spark sorts the rules by their 64-bit xxhash. Each executor fetches the index files once and memory-maps
them, so its tasks share them and only the memory pages they probe need to be resident. URLs are
classified during the scan, without a shuffle, so skew in the host distribution does not matter.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadtally.llm.batches import map_texts, spread
from roadtally.llm.documents import ascii_lower, unwrap_row, text_or_empty, wrap_row
from roadtally.workspace import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
# Maximum index size on each executor's local disk, enough for a few hundred million rules.
MAX_INDEX_BYTES = 16 * 1024**3

# The seed used by Spark's `xxhash64`, and the size of an entry excluding its key.
_HASH_SEED = 42
_ENTRY_BYTES = 24


def _mmap_index_part(name: str) -> pa.RecordBatch:
    """Memory-map an index part file. The first task to need it writes an Arrow copy next to the Parquet file."""
    parquet_path = Path(SparkFiles.get(name))
    arrow_path = parquet_path.with_suffix(".arrow")
    if not arrow_path.exists():
        entries = pq.ParquetFile(parquet_path).read()
        temp_path = f"{arrow_path}.{uuid.uuid4().hex}"
        with pa.OSFile(temp_path, "wb") as file, pa.ipc.new_file(
            file, entries.schema
        ) as writer:
            columns = [column.combine_chunks() for column in entries.columns]
            writer.write_batch(pa.record_batch(columns, schema=entries.schema))
        os.replace(temp_path, arrow_path)
    return pa.ipc.open_file(pa.memory_map(str(arrow_path))).get_batch(0)


@dataclass(frozen=True)
class UrlIndex:
    """Sorted digests of every rule and every host that has rules, stored with their full keys."""

    files: tuple[str, ...]
    longest_key: int
    digest_bits: int

    def _entries(self, keys: set[str], field: str) -> dict:
        """Look up `field` for each of `keys` in the index, comparing full keys to rule out hash collisions."""
        lookup_keys = pa.array(list(keys), pa.string())
        digests = np.fromiter(
            (xxh64_intdigest(key.encode(), _HASH_SEED) for key in keys),
            np.uint64,
            len(keys),
        )
        digests = digests.view(np.int64) >> (64 - self.digest_bits)
        values_by_key = {}
        for part in map(_mmap_index_part, self.files):
            low, high = (
                np.searchsorted(part["digest"].to_numpy(), digests, side)
                for side in ("left", "right")
            )
            key_idx, offset = spread(high - low)
            digest_matches = part.take(low[key_idx] + offset)
            key_matches = digest_matches.filter(
                pc.equal(digest_matches["key"], lookup_keys.take(key_idx))
            )
            values_by_key.update(
                zip(key_matches["key"].to_pylist(), key_matches[field].to_pylist())
            )
        return values_by_key

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host and its parent domains, truncating hosts that are too long to be an index key."""
        domain = host[-self.longest_key - 1 :]
        while domain:
            yield domain
            domain = domain.partition(".")[2]

    def longest_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the longest matching rule for each URL and whether it blocks, or nulls if no rule matches."""
        hosts = hosts.to_pylist()
        domains_by_host = {host: list(self._domains(host)) for host in set(hosts)}
        path_lengths = self._entries(
            {domain for domains in domains_by_host.values() for domain in domains},
            "path_lengths",
        )
        candidates = [
            [
                domain + path[:length]
                for domain in domains_by_host[host]
                for length in path_lengths.get(domain, ())
            ]
            for host, path in zip(hosts, paths.to_pylist())
        ]
        blocks_by_rule = self._entries(
            {rule for rules in candidates for rule in rules}, "blocks"
        )
        priorities = {
            rule: (len(rule), blocks, rule)
            for rule, blocks in blocks_by_rule.items()
            if blocks is not None
        }
        best_matches = [
            max(filter(None, map(priorities.get, rules)), default=(0, None, None))[1:]
            for rules in candidates
        ]
        return pa.array(
            best_matches, pa.struct([("blocks", pa.bool_()), ("rule", pa.string())])
        )


def build_index(
    rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES, digest_bits: int = 64
) -> UrlIndex:
    """Build an index from `host`, `path` and `verdict` rules and distribute its files to every executor.

    A path must be empty or start with a slash. A null path is treated as empty and matches every path.
    Rules without a host are ignored, and conflicting duplicates resolve to block. An invalid path or
    verdict, or an index larger than `max_bytes`, raises an error. Lowering `digest_bits` only adds hash
    collisions and does not change the results.
    """
    host, path = F.col("host"), F.col("path")
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & F.left(path, F.lit(1)).isin("", "/")
    )
    invalid_rule_error = F.raise_error(
        F.concat(F.lit("not a URL rule: "), F.to_json(F.struct(host, path, "verdict")))
    )
    blocks = F.when(is_valid, F.col("verdict") == BLOCK).otherwise(invalid_rule_error)

    def build_entry(key: Column, is_blocked: Column, path_length: Column) -> Column:
        return F.struct(
            key.alias("key"), is_blocked.alias("blocks"), path_length.alias("length")
        )

    rule_and_host_entries = F.array(
        build_entry(F.concat(host, path), blocks, F.lit(None)),
        build_entry(host, F.lit(None), F.length(path)),
    )
    entries, metrics = materialize_with_metrics(
        rules.select(
            ascii_lower(F.col("host")).alias("host"),
            text_or_empty("path").alias("path"),
            "verdict",
        )
        .filter(host != "")
        .select(F.inline(rule_and_host_entries))
        .groupBy("key")
        .agg(
            F.max("blocks").alias("blocks"),
            F.collect_set("length").alias("path_lengths"),
        )
        .withColumn("digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits))
        .orderBy("digest"),
        size=F.coalesce(F.sum(F.octet_length("key") + _ENTRY_BYTES), F.lit(0)),
        longest=F.coalesce(F.max(F.length("key")), F.lit(0)),
    )
    if metrics["size"] > max_bytes:
        raise ValueError(
            f"the index would take {metrics['size']} bytes on each executor; {max_bytes} are allowed"
        )
    files = sorted(entries.inputFiles())
    for file in files:
        rules.sparkSession.sparkContext.addFile(file)
    return UrlIndex(
        tuple(file.rpartition("/")[2] for file in files),
        metrics["longest"],
        digest_bits,
    )


def judge_urls(pages: DataFrame, index: UrlIndex, default: str = ALLOW) -> DataFrame:
    """Add the `host` and `path` parsed from each row's `url`, the matching `rule` and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path runs
    from there to a `?` or `#`. A rule matches its host and all subdomains when the rule's path is a prefix
    of the URL's path. The longest match wins, and ties resolve to block. If nothing matches, `rule` is
    null and the verdict is `default`.

    A null URL or one without `://` has an empty host and path. Duplicate rows are kept, existing columns
    with the output names are overwritten, and empty input returns an empty result.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        wrap_row(), ascii_lower(host).alias("host"), path.alias("path")
    )
    matched_rule = map_texts(
        index.longest_rules,
        "struct<blocks: boolean, rule: string>",
        F.col("host"),
        F.col("path"),
    )
    is_blocked = F.col("found.blocks")
    return unwrap_row(
        parsed.withColumn("found", matched_rule),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("found.rule"),
        verdict=F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
    )
