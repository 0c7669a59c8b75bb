"""Traversal of cursor-paginated scans over responses that have already landed.

A scan is a linked list of pages, and one scan can account for a large share of all pages, so a large
scan is never collected into one task. Pages almost always land in cursor order. Window functions over
blocks of responses detect these in-order segments (the `stretch` column), each segment is collapsed to
one node, and only the few links between segments are traversed. The result is exact for any arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.operators.graph import traverse_chains
from roadtally.operators.scores import REQUEST_COLUMNS
from roadtally.sources.list_responses import parse_pages
from roadtally.workspace import materialize_with_metrics

SCAN_KEY = ["scan_id", "endpoint"]
# Identifies a scan's request. A long list can be fetched in slices, each identified by its filter parameters.
LIST_REQUEST_KEY = ["endpoint", *REQUEST_COLUMNS, "slice"]
RESPONSES_PER_BLOCK = 100_000


def _get_first_valid_responses(pages: DataFrame, block_size: int) -> DataFrame:
    """Return the first valid response per cursor, with `stretch` set to its segment's first `response_id`."""
    first_responses = (
        pages.filter(F.isnull("error"))
        .groupBy(*SCAN_KEY, F.col("after_cursor").alias("cursor"))
        .agg(
            F.min(F.struct("response_id", "next_cursor", "record_count")).alias("best")
        )
        .select(
            *SCAN_KEY,
            "cursor",
            "best.*",
            F.floor(F.col("best.response_id") / block_size).alias("block"),
        )
    )
    block_window = Window.partitionBy(*SCAN_KEY, "block").orderBy("response_id")
    continues_segment = (
        F.lag("next_cursor").over(block_window) == F.col("cursor")
    ).eqNullSafe(True)
    with_segment_starts = first_responses.withColumn(
        "begins", F.when(~continues_segment, F.col("response_id"))
    )
    return with_segment_starts.withColumn("stretch", F.max("begins").over(block_window))


def _build_segment_links(responses: DataFrame) -> DataFrame:
    """Return one row per segment, with its `pages` and the page and segment that its last cursor points to."""
    segments = responses.groupBy(*SCAN_KEY, "block", "stretch").agg(
        F.bool_or(F.isnull("cursor")).alias("is_start"),
        F.max_by("next_cursor", "response_id").alias("exit_cursor"),
        F.collect_list(F.struct("response_id", "record_count")).alias("pages"),
    )
    successors = responses.select(
        *SCAN_KEY,
        F.col("cursor").alias("exit_cursor"),
        F.col("stretch").alias("successor"),
        F.col("response_id").alias("next_page"),
    )
    return segments.join(successors, [*SCAN_KEY, "exit_cursor"], "left")


def _get_visited_pages(visited_segments: DataFrame) -> DataFrame:
    """Return the pages of each visited segment from its earliest entry point, which may be mid-segment."""

    def build_visit(segment_column: str, entry_id: Column, pages: Column) -> Column:
        return F.struct(
            F.col(segment_column).alias("stretch"),
            entry_id.alias("entry"),
            pages.alias("pages"),
        )

    current_visit = build_visit(
        "stretch", F.when(F.col("is_start"), F.col("stretch")), F.col("pages")
    )
    return (
        visited_segments.select(
            *SCAN_KEY,
            F.inline(
                F.array(
                    current_visit,
                    build_visit("successor", F.col("next_page"), F.lit(None)),
                )
            ),
        )
        .groupBy(*SCAN_KEY, "stretch")
        .agg(
            F.min("entry").alias("entry"),
            F.any_value("pages", ignoreNulls=True).alias("pages"),
        )
        .select(*SCAN_KEY, "entry", F.inline("pages"))
        .filter(F.col("response_id") >= F.col("entry"))
    )


class CursorTraversal:
    """Follows the cursor chain of each scan in `list_pages`. The traversal runs eagerly on construction.

    A scan starts at the request without a cursor and uses the first valid response for each cursor.
    It is finished unless it reaches a cursor with no valid response. A cursor that cycles back to
    an earlier page ends the scan, just as a last page does.

    Response bodies are read only once and never shuffled. `pages` holds the parsed results.
    """

    def __init__(self, list_pages: DataFrame, block_size: int = RESPONSES_PER_BLOCK):
        self.pages, metrics = materialize_with_metrics(
            parse_pages(list_pages), responses=F.count("*")
        )

        def coalesce_if_small(df: DataFrame) -> DataFrame:
            """Coalesce to one partition if all responses fit in one block, to avoid shuffles."""
            return df.coalesce(1) if metrics["responses"] <= block_size else df

        links = _build_segment_links(
            _get_first_valid_responses(coalesce_if_small(self.pages), block_size)
        )
        visited_segments = coalesce_if_small(traverse_chains(links, "stretch"))
        self._taken = _get_visited_pages(visited_segments)
        self._dead_ends = visited_segments.filter(
            F.isnull("successor") & F.isnotnull("exit_cursor")
        ).select(*SCAN_KEY, F.col("exit_cursor").alias("resume_cursor"))

    def summary(self) -> DataFrame:
        """Return one row per scan with its completion status, page, record and failure counts, and resume cursor."""
        failed_count = F.count_distinct(
            F.when(F.isnotnull("error"), F.col("response_id"))
        ).alias("failed_responses")
        totals = self._taken.groupBy(*SCAN_KEY).agg(
            F.count("*").alias("pages"), F.sum("record_count").alias("records")
        )
        return (
            self.pages.groupBy(*SCAN_KEY)
            .agg(failed_count)
            .join(totals, SCAN_KEY, "left")
            .fillna(0, ["pages", "records"])
            .join(self._dead_ends, SCAN_KEY, "left")
            .withColumn("finished", (F.col("pages") > 0) & F.isnull("resume_cursor"))
            .select(
                *SCAN_KEY,
                "finished",
                "pages",
                "records",
                "failed_responses",
                "resume_cursor",
            )
        )

    def requests(self) -> DataFrame:
        """Return one row per `LIST_REQUEST_KEY`, with the `finished` flag of its latest scan."""
        latest_scans = self.pages.groupBy(*LIST_REQUEST_KEY).agg(
            F.max("scan_id").alias("scan_id")
        )
        return latest_scans.join(self.summary(), SCAN_KEY).select(
            *LIST_REQUEST_KEY, "finished"
        )

    def accepted_pages(self) -> DataFrame:
        """Return the `pages` on the cursor chains of finished scans. Incomplete scans are excluded entirely."""
        accepted = self._taken.join(self._dead_ends, SCAN_KEY, "left_anti")
        return self.pages.join(accepted, "response_id", "left_semi")
