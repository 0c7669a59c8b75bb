"""Extract the scorecard inputs for a set of periods from the API into a landing zone."""

import logging
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.groups import get_group_members
from roadtally.operators.periods import (
    InvalidPeriod,
    Period,
    Periods,
    with_period_bounds,
)
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sources import lists
from roadtally.sources.cursors import LIST_REQUEST_KEY, CursorTraversal
from roadtally.sources.landing import LandingZone
from roadtally.sources.live import SCAN_COLUMNS, fetch_lists, fetch_trips
from roadtally.sources.service import ApiClient
from roadtally.sources.trip_responses import REQUEST_KEY, find_pending_requests
from roadtally.workspace import (
    materialize,
    materialize_partitioned,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)


def _next_id(pages: DataFrame, column: str) -> int:
    return pages.agg(F.coalesce(F.max(column) + 1, F.lit(0))).first()[0]


def find_pending_scans(
    landing: LandingZone,
    periods: Sequence[Period],
    slices: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the pending list scans for tags, vehicles and each period's scores.

    A list is scanned in full unless `slices` or the landing zone defines slices for it, in which
    case every slice must finish. An interrupted scan restarts under a new id because cursors expire.
    """
    score_requests = with_period_bounds(
        Periods.of(landing.spark, periods).frame, rules
    ).select(
        F.lit(lists.SCORES).alias("endpoint"),
        F.lit(rules.score_type).alias("score_type"),
        F.col("start_iso").alias("start_time"),
        F.col("end_iso").alias("end_time"),
    )
    other_requests = landing.spark.tvf.explode(
        F.lit([lists.TAGS, lists.VEHICLES])
    ).toDF("endpoint")
    required = score_requests.unionByName(other_requests, allowMissingColumns=True)

    traversal = CursorTraversal(landing.list_pages)
    landed = materialize(traversal.requests())
    planned = landed.select(LIST_REQUEST_KEY)
    if slices is not None:
        planned = planned.unionByName(slices, allowMissingColumns=True).select(
            LIST_REQUEST_KEY
        )
    return (
        planned.unionByName(
            required.subtract(planned.select(required.columns)),
            allowMissingColumns=True,
        )
        .subtract(landed.filter("finished").select(LIST_REQUEST_KEY))
        .orderBy(LIST_REQUEST_KEY)
        .withColumn(
            "scan_id",
            F.monotonically_increasing_id() + _next_id(traversal.pages, "scan_id"),
        )
        .select(SCAN_COLUMNS)
    )


def extract(
    client: ApiClient,
    landing: LandingZone,
    periods: Sequence[Period],
    slices: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Fetch and land the list endpoints, then the trips of vehicles that belong to a group.

    A landing zone holds a single extract, so a rerun requests only the missing data. To paginate
    a long list in parallel, pass `slices`: rows of `endpoint` and `slice` (the URL parameters
    that select a subset), plus the score type and period for scores.
    """
    for earlier, later in pairwise(sorted(periods)):
        if later.first_day in earlier:
            raise InvalidPeriod(
                f"{earlier} and {later} overlap, so their trips would land twice"
            )
    scans = materialize(find_pending_scans(landing, periods, slices, rules))
    landing.add_list_pages(
        fetch_lists(scans, client, _next_id(landing.list_pages, "response_id"))
    )

    pages = lists.accepted_pages(landing.list_pages, lists.TAGS, lists.VEHICLES)
    members = get_group_members(
        lists.parse_vehicles(pages), lists.parse_tags(pages), rules
    )
    _fetch_and_land_trips(
        client,
        landing,
        find_pending_requests(members, periods, landing.trip_pages, rules),
    )


def _fetch_and_land_trips(
    client: ApiClient, landing: LandingZone, requests: DataFrame
) -> None:
    """Execute the trip requests in batches and land the responses.

    Requests are materialized first so that their ids are stable across task retries. Each batch
    covers a range of vehicles and is stored as its own partition, so it reads only its own requests.
    """
    request_id = F.monotonically_increasing_id() + _next_id(
        landing.trip_pages, "request_id"
    )
    requests_with_ids, metrics = materialize_with_metrics(
        requests.withColumn("request_id", request_id), total=F.count("*")
    )
    num_batches = math.ceil(metrics["total"] / client.policy.requests_per_installment)
    batches = requests_with_ids.withColumn("installment", F.lit(0))
    if num_batches > 1:
        partitioned = requests_with_ids.select(
            "request_id", *REQUEST_KEY
        ).repartitionByRange(num_batches, *REQUEST_KEY)
        batches = materialize_partitioned(
            partitioned.withColumn("installment", F.spark_partition_id()), "installment"
        )
    for batch_id in range(num_batches):
        batch = batches.filter(F.col("installment") == batch_id)
        landing.add_trip_pages(fetch_trips(batch, client))
        log.info(
            "Landed installment %d of %d of the trip responses",
            batch_id + 1,
            num_batches,
        )
