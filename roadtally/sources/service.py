"""HTTP client for the fleet API. See `roadtally.sources.live` for how Spark distributes the requests."""

import http.client
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from time import sleep
from typing import Any, NamedTuple


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, rate limit and concurrency settings for API requests. Durations are in seconds.

    Trip responses are written in batches of about `requests_per_installment` requests, which bounds
    the number of requests that must be repeated if the job is killed.
    """

    max_attempts: int = 3
    timeout: float = 30.0
    list_retry_delay: float = 10.0
    trip_retry_delay: float = 5.0
    page_delay: float = 0.5
    connections: int = 8
    requests_per_installment: int = 100_000


class RequestAttempt(NamedTuple):
    """A single attempt at a request. `scan_id` distinguishes scans of the same list endpoint."""

    endpoint: str
    params: Mapping[str, Any]
    attempt: int
    scan_id: int | None = None


Transport = Callable[[RequestAttempt, float], tuple[int | None, str | None]]
"""Sends a request with a timeout and returns its status and body; both are None if there is no response."""


@dataclass(frozen=True)
class HttpTransport:
    """A `Transport` that sends GET requests with a bearer token to each endpoint's URL."""

    urls: Mapping[str, str]
    token: str = field(repr=False)

    def __call__(
        self, request_attempt: RequestAttempt, timeout: float
    ) -> tuple[int | None, str | None]:
        url_parts = urllib.parse.urlsplit(self.urls[request_attempt.endpoint])
        query = urllib.parse.urlencode(
            [*urllib.parse.parse_qsl(url_parts.query), *request_attempt.params.items()]
        )
        request = urllib.request.Request(url_parts._replace(query=query).geturl())
        request.add_header("Accept", "application/json")
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with self._open(request, timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None

    @staticmethod
    def _open(request: urllib.request.Request, timeout: float):
        try:
            return urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as error_response:
            return error_response


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_payload(status: int | None, body: str | None) -> dict | None:
    if status != http.HTTPStatus.OK or body is None:
        return None
    try:
        parsed = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _get_next_cursor(payload: dict) -> str | None:
    pagination = payload.get("pagination")
    if not isinstance(pagination, dict) or pagination.get("endCursor") in (None, ""):
        return None
    has_next = (
        pagination.get("hasNextPage") is True or pagination.get("has_next_page") is True
    )
    return str(pagination["endCursor"]) if has_next else None


@dataclass(frozen=True)
class ApiClient:
    """Fetches the response rows for a request row. Failed attempts are returned as rows, not raised."""

    transport: Transport
    policy: FetchPolicy = FetchPolicy()

    def _attempts(
        self, request_attempt: RequestAttempt, retry_delay: float
    ) -> tuple[list[dict], dict | None]:
        """Send a request with retries. Return one row per attempt and the payload, or None if all failed."""
        rows, payload = [], None
        while payload is None and len(rows) < self.policy.max_attempts:
            if rows:
                sleep(retry_delay)
            attempt = len(rows) + 1
            status, body = self.transport(
                request_attempt._replace(attempt=attempt), self.policy.timeout
            )
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            rows.append(
                {
                    "attempt": attempt,
                    "fetched_at": now,
                    "http_status": status,
                    "body": body,
                }
            )
            payload = _parse_payload(status, body)
        return rows, payload

    def scan(self, request: dict) -> Iterator[dict]:
        """Paginate through a list endpoint, stopping at the last page, a repeated cursor or a failed page."""
        cursor, seen_cursors = None, set()
        while True:
            params = {
                **dict(urllib.parse.parse_qsl(request.get("slice") or "")),
                "scoreType": request["score_type"],
                "startTime": request["start_time"],
                "endTime": request["end_time"],
                "after": cursor,
            }
            non_null_params = {
                name: value for name, value in params.items() if value is not None
            }
            request_attempt = RequestAttempt(
                request["endpoint"], non_null_params, 1, request["scan_id"]
            )
            rows, payload = self._attempts(
                request_attempt, self.policy.list_retry_delay
            )
            yield from ({**request, **row, "after_cursor": cursor} for row in rows)
            seen_cursors.add(cursor)
            cursor = _get_next_cursor(payload or {})
            if cursor in seen_cursors:
                return
            sleep(self.policy.page_delay)

    def trips(self, request: dict) -> Iterator[dict]:
        """Fetch the trips for one vehicle and period."""
        params = {
            "vehicleId": request["vehicle_id"],
            "startMs": request["period_start_ms"],
            "endMs": request["period_end_ms"],
        }
        rows, _ = self._attempts(
            RequestAttempt("trips", params, 1), self.policy.trip_retry_delay
        )
        yield from ({**request, **row} for row in rows)
