"""Fetching from the fleet service on the executors.

Requests are rows, dealt out over as many tasks as the policy allows connections. Every action on
a result calls the service again, so write it once and compute from what landed.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.sources.cursors import LIST_REQUEST_KEY
from roadtally.sources.service import ApiClient
from roadtally.sources.trip_responses import REQUEST_KEY
from roadtally.workspace import distribute_package

SCAN_COLUMNS = ["scan_id", *LIST_REQUEST_KEY]

# Bodies run to megabytes, so they are handed over a few at a time.
_RESPONSES_PER_BATCH = 64


def _fetch_responses(
    requests: DataFrame, answer: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    distribute_package(requests.sparkSession)
    row_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(row_type)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for request in batch.to_pylist()
            for row in answer(request)
        )
        while chunk := list(islice(rows, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return requests.mapInArrow(fetch_partition, row_type)


def fetch_lists(scans: DataFrame, client: ApiClient, first_id: int = 0) -> DataFrame:
    """Walk each scan's cursors and return all responses, numbered from `first_id` upwards.

    A cursor is only known from the page before it, so it is the scans that run side by side. The
    numbers follow the order of the scans, not of the answers, so they do not depend on timing.
    """
    dealt = scans.select(SCAN_COLUMNS).repartitionByRange(
        client.policy.connections, *SCAN_COLUMNS
    )
    pages = _fetch_responses(
        dealt.sortWithinPartitions(SCAN_COLUMNS), client.scan, schemas.LANDED_LIST_PAGES
    )
    return pages.withColumn("response_id", F.monotonically_increasing_id() + first_id)


def fetch_trips(requests: DataFrame, client: ApiClient) -> DataFrame:
    """Make each request, given by its `request_id`, vehicle and period, and return all responses.

    Each connection takes a range of vehicles in order, so a vehicle's periods are asked for together.
    """
    order = [*REQUEST_KEY, "request_id"]
    dealt = requests.select(order).repartitionByRange(client.policy.connections, *order)
    return _fetch_responses(
        dealt.sortWithinPartitions(order), client.trips, schemas.TRIP_PAGES
    )
