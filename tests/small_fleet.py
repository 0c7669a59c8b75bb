"""A test fleet small enough to calculate its expected scorecard by hand."""

from datetime import date, datetime

from roadtally import Fleet, Period, schemas
from tests.support import HOUR, period_bounds_iso, ms, table

WEEK = Period(date(2024, 1, 8), date(2024, 1, 14))
AS_OF = datetime(2024, 1, 17, 12)
CUTOFF = datetime(2024, 1, 14, 23, 59, 59)

TAGS = [
    ("1", "EC-01", None),
    ("2", "EC-02", None),
    ("3", "EC-03", None),
    ("4", "EC-04", None),
    ("5", "EC-05", None),
    ("8", "EC-08", None),
    ("11", "north", "1"),
    ("12", "south", "1"),
    ("21", "east", "2"),
    ("31", "hill", "3"),
    ("41", "west", "4"),
]

# Maps each vehicle ID to its ordered tag IDs and the driver ID of each of its trips.
_VEHICLES = {
    "101": (["11"], ["7", "0", "7"]),
    "102": (["12", "21"], ["0", None]),
    "103": (["21"], ["0", "0"]),
    "104": (["41"], ["9"]),
    "105": (["1", "11"], ["9"]),
    "106": (None, []),
    "107": ([], []),
    "108": (["31"], ["8"]),
    "109": (["11"], []),
}
_TAG_BY_ID = {tag[0]: tag for tag in TAGS}

VEHICLES = [
    (
        vehicle_id,
        f"unit {vehicle_id}",
        tag_ids and [_TAG_BY_ID[tag_id] for tag_id in tag_ids],
    )
    for vehicle_id, (tag_ids, _) in _VEHICLES.items()
]
TRIPS = [
    (
        vehicle_id,
        ms("2024-01-09") + n * HOUR,
        ms("2024-01-09") + (n + 1) * HOUR,
        driver_id,
    )
    for vehicle_id, (_, driver_ids) in _VEHICLES.items()
    for n, driver_id in enumerate(driver_ids)
]

_REQUEST = ("vehicle", *period_bounds_iso(WEEK))
_MANY_BEHAVIORS = [("harshBrake", 2), ("harshBrake", 1), ("harshTurn", 4)]
SCORES = [
    (
        "1",
        *_REQUEST,
        92,
        5_400_000,
        123_456,
        _MANY_BEHAVIORS,
        [("maxSpeed", 900_000), ("moderate", 60_000)],
    ),
    ("2", *_REQUEST, 80, 1_000_000, 500, [("harshTurn", 1)], [("moderate", 1000)]),
    ("3", *_REQUEST, 100, 3_600_000, 1000, [], []),
    ("4", *_REQUEST, 70, 7_200_000, 2000, [("harshAccel", 1)], None),
    ("5", *_REQUEST, 99, 1800, 1, None, [("maxSpeed", 3600)]),
]

EXPECTED_SCORECARD = [
    ("1", "EC-01", 3, 5, 0.6, 92, 1.5, 123.456, None, 3, 4, 0, CUTOFF),
    ("2", "EC-02", 0, 2, 0.0, 80, 0.278, 0.5, None, None, 1, None, CUTOFF),
    ("3", "EC-03", 1, 1, 1.0, None, None, None, None, None, None, None, CUTOFF),
    ("5", "EC-05", None, None, None, 99, 0.001, 0.001, None, None, None, 0, CUTOFF),
    ("8", "EC-08", None, None, None, None, None, None, None, None, None, None, CUTOFF),
]


def fleet(trips=TRIPS, vehicles=VEHICLES, tags=TAGS, scores=SCORES) -> Fleet:
    return Fleet(
        table(schemas.TRIPS, trips),
        table(schemas.VEHICLES, vehicles),
        table(schemas.TAGS, tags),
        table(schemas.SCORES, scores),
    )
