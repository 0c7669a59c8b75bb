"""Tests for individual API calls. The token and all bodies are synthetic, and no sockets are opened."""

import io
import json
import urllib.error
import urllib.request
import urllib.response

import pytest

from roadtally.sources import service
from roadtally.sources.service import RequestAttempt, ApiClient, HttpTransport
from tests.fake_service import FakeService

TAG_SCAN = {
    "scan_id": 1,
    "endpoint": "tags",
    "score_type": None,
    "start_time": None,
    "end_time": None,
}
TRIP_REQUEST = {
    "request_id": 1,
    "vehicle_id": "101",
    "period_start_ms": 0,
    "period_end_ms": 1,
}
TRANSPORT = HttpTransport(
    {"tags": "https://fleet.example/tags?limit=5"}, token="made-up"
)


@pytest.fixture(autouse=True)
def pauses(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(service, "sleep", sleep_durations.append)
    return sleep_durations


def test_scan_throttles_pages_and_backs_off_between_retries(pauses):
    rows = list(
        ApiClient(FakeService(page_size=6, failures={"tags": 2})).scan(TAG_SCAN)
    )
    calls = [(row["after_cursor"], row["attempt"]) for row in rows]
    assert calls == [(None, 1), ("6", 1), ("6", 2), ("6", 3)]
    assert pauses == [0.5, 10, 10]


def test_trip_request_stops_retrying_after_three_attempts(pauses):
    rows = list(ApiClient(FakeService(failures={"101": 3})).trips(TRIP_REQUEST))
    assert [row["http_status"] for row in rows] == [None, 200, 503]
    assert pauses == [5, 5]


@pytest.mark.parametrize(
    ("paging", "pages"),
    [
        ({"hasNextPage": True, "endCursor": "same"}, 2),
        ({"has_next_page": True, "endCursor": "same"}, 2),
        ({"hasNextPage": True, "endCursor": ""}, 1),
        ({"hasNextPage": True}, 1),
        ({"hasNextPage": "true", "endCursor": "next"}, 1),
        (None, 1),
    ],
)
def test_scan_terminates_on_repeated_cursor_or_invalid_pagination(paging, pages):
    client = ApiClient(
        lambda request, timeout: (200, json.dumps({"pagination": paging}))
    )
    assert len(list(client.scan(TAG_SCAN))) == pages


def test_request_includes_query_params_token_and_timeout(monkeypatch):
    captured_request = {}

    def fake_urlopen(request, timeout):
        captured_request.update(
            url=request.full_url,
            login=request.get_header("Authorization"),
            timeout=timeout,
        )
        return urllib.response.addinfourl(
            io.BytesIO('{"a": "ñ"}'.encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert TRANSPORT(RequestAttempt("tags", {"after": "a&b"}, 1), 30) == (
        200,
        '{"a": "ñ"}',
    )
    assert captured_request == {
        "url": "https://fleet.example/tags?limit=5&after=a%26b",
        "login": "Bearer made-up",
        "timeout": 30,
    }
    assert "made-up" not in repr(TRANSPORT)


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
    ],
)
def test_transport_converts_errors_to_responses(monkeypatch, error, answer):
    def fake_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert TRANSPORT(RequestAttempt("tags", {}, 1), 30) == answer
