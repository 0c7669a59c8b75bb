"""A fake transport that serves the small fleet dataset from memory, with simulated failures."""

import json
from dataclasses import dataclass, field

from roadtally.sources.service import RequestAttempt, FetchPolicy
from tests.small_fleet import SCORES, TAGS, TRIPS, VEHICLES

NO_DELAY_POLICY = FetchPolicy(
    list_retry_delay=0, trip_retry_delay=0, page_delay=0, connections=3
)


def _rows_to_dicts(fields, rows):
    return rows and [dict(zip(fields, row)) for row in rows]


def _tags_to_dicts(rows):
    return _rows_to_dicts(("id", "name", "parentTagId"), rows)


def _build_records(request: RequestAttempt) -> list[dict]:
    if request.endpoint == "tags":
        return _tags_to_dicts(TAGS)
    if request.endpoint == "vehicles":
        vehicles = [
            {"id": int(vehicle_id), "name": name, "tags": _tags_to_dicts(tags)}
            for vehicle_id, name, tags in VEHICLES
        ]
        return (
            vehicles[int(request.params["half"]) :: 2]
            if "half" in request.params
            else vehicles
        )
    requested_key = [
        request.params[name] for name in ("scoreType", "startTime", "endTime")
    ]
    return [
        {
            "tagId": tag_id,
            "tagScore": score,
            "driveTimeMilliseconds": drive_ms,
            "driveDistanceMeters": meters,
            "behaviors": _rows_to_dicts(("behaviorType", "count"), behaviors),
            "speeding": _rows_to_dicts(
                ("speedingType", "durationMilliseconds"), speeding
            ),
        }
        for tag_id, *score_key, score, drive_ms, meters, behaviors, speeding in SCORES
        if score_key == requested_key
    ]


@dataclass
class FakeService:
    """In-memory transport with failure injection.

    `failures` maps a vehicle id, or a list endpoint (suffixed with its `half` parameter, if any), to the
    number of attempts that fail. For list endpoints, only pages after the first fail.
    """

    page_size: int = 4
    failures: dict[str, int] = field(default_factory=dict)

    def __call__(
        self, request: RequestAttempt, timeout: float
    ) -> tuple[int | None, str | None]:
        list_key = request.endpoint + request.params.get("half", "")
        resource_key = request.params.get("vehicleId") or (
            list_key if "after" in request.params else None
        )
        if request.attempt <= self.failures.get(resource_key, 0):
            return [(None, None), (200, '{"data": ['), (503, "busy")][
                request.attempt - 1
            ]
        if request.endpoint == "trips":
            start_ms = request.params["startMs"]
            end_ms = request.params["endMs"]
            trips = [
                trip[1:]
                for trip in TRIPS
                if trip[0] == resource_key and start_ms <= trip[1] <= end_ms
            ]
            return 200, json.dumps(
                {"trips": _rows_to_dicts(("startMs", "endMs", "driverId"), trips)}
            )
        records = _build_records(request)
        start = int(request.params.get("after", 0))
        end = start + self.page_size
        has_next_key = (
            "has_next_page" if request.endpoint == "tag_scores" else "hasNextPage"
        )
        pagination = {"endCursor": str(end), has_next_key: end < len(records)}
        return 200, json.dumps({"data": records[start:end], "pagination": pagination})
