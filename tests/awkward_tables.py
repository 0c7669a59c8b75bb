"""Small, seeded test tables covering the edge cases that the tables' guarantees allow.

All data is synthetic, including the malformed JSON. Values are drawn from tiny domains, so
ties, duplicates, cycles and boundary values are common, and nullable fields are often null.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from roadtally import Period
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    TABLE_SCHEMAS,
    build_arrow_table,
    period_bounds_iso,
    period_bounds_ms,
    ms,
    ms_to_utc,
)

WEEKS = Period(date(2022, 9, 5), date(2023, 1, 22)).weeks()
RANGES = [
    Period(date(2022, 10, 1), date(2022, 10, 31)),
    Period(date(2022, 10, 12), date(2022, 10, 25)),
]
GROUP_IDS = ["1", "2", "3", "4"]
TAG_IDS = [str(number) for number in range(1, 19)]
VEHICLE_IDS = [str(number) for number in range(1, 41)] + ["ñ", " 1"]
BOUNDARY_DATES = [
    "2022-09-05",
    "2022-10-24",
    "2022-10-30",
    "2022-10-31",
    "2022-11-01",
    "2022-12-19",
]
BOUNDARY_DATES += ["2022-12-23", "2023-01-02", "2023-01-05", "2023-01-09", "2023-01-16"]
BAD_RESPONSES = [
    (None, None),
    (429, '{"message": "slow down"}'),
    (
        500,
        '{"data": [{"id": 1}], "trips": [{}], "pagination": {"endCursor": "1", "hasNextPage": true}}',
    ),
    (502, "<html>"),
    (200, None),
    (200, ""),
    (200, "[{}]"),
    (200, "null"),
    (200, '{"data": [{"id": 1}'),
    (200, '{"trips": []} and more'),
    (200, "{'data': []}"),
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_probability=0.15):
        return None if self.random() < null_probability else value

    def pick(self, *values):
        return self.choice(values)

    def some(self, factory, max_size):
        return self.maybe(
            [self.maybe(factory(), 0.08) for _ in range(self.randint(0, max_size))],
            0.08,
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def record(self, **fields):
        """Build a JSON object, randomly omitting fields and casting numeric ids to integers."""
        return {
            name: int(value) if str(value).isdigit() and self.random() < 0.4 else value
            for name, value in fields.items()
            if self.random() > 0.08
        }

    def instant(self):
        offset = self.pick(
            0, -1, -1000, HOUR, 2 * HOUR, 3 * HOUR, 12 * HOUR, 12 * HOUR + 1, -12 * HOUR
        )
        return (
            ms(self.choice(BOUNDARY_DATES)) + offset + self.pick(0, 0, 0, 30 * MINUTE)
        )

    def tag_name(self, tag_id):
        fixed_names = {
            "1": "EC-01",
            "2": "EC-02",
            "3": "EC-02",
            "4": "EC-10",
            "5": "ec-01",
            "6": "EC-03 ",
        }
        return fixed_names.get(tag_id) or self.maybe(self.pick("Patio", "Ruta Ñ"))

    def tag_copy(self):
        tag_id = self.choice([*TAG_IDS, "gone"])
        parent_id = self.choice(GROUP_IDS * 15 + TAG_IDS)
        return self.maybe(tag_id), self.tag_name(tag_id), self.maybe(parent_id, 0.05)

    def fleet_tags(self):
        parent_ids = {
            tag_id: self.maybe(self.choice([*TAG_IDS, "gone"])) for tag_id in TAG_IDS
        }
        parent_ids |= {"16": "16", "17": "18", "18": "17"}
        return [
            (tag_id, self.tag_name(tag_id), parent_id)
            for tag_id, parent_id in parent_ids.items()
        ] + [("0", "EC-08")]

    def fleet_vehicles(self):
        return self.with_repeats([(v, *self.listing(v, 0)) for v in VEHICLE_IDS[3:]])

    def listing(self, vehicle_id, variant):
        if vehicle_id in ("7", " 1") and variant == 0:
            return "shared or idle", [("9", "Patio", "2")]
        vehicle_rng = _EdgeCaseGenerator(f"{vehicle_id}/{variant}")
        return vehicle_rng.maybe(vehicle_rng.pick("unit", " unit ")), vehicle_rng.some(
            vehicle_rng.tag_copy, 4
        )

    def vehicle_snapshots(self):
        snapshot_times = [
            ms_to_utc(ms(day) + self.pick(0, 2 * HOUR)) for day in BOUNDARY_DATES[1:]
        ]
        return self.with_repeats(
            [
                (
                    vehicle_id,
                    pulled_at,
                    *self.listing(vehicle_id, self.pick(0, 0, 0, 1, 2)),
                )
                for vehicle_id in VEHICLE_IDS[:-3]
                for pulled_at in snapshot_times
                if self.random() < 0.7
            ]
        )

    def fleet_trips(self):
        def make_trip():
            start_ms = self.instant()
            duration_ms = self.pick(
                0, -MINUTE, 1800, 30 * MINUTE, HOUR, HOUR, 2 * HOUR, DAY, 3 * DAY
            )
            vehicle_id = self.choice(VEHICLE_IDS[:-1] + ["7"] * 15)
            vehicle_index = VEHICLE_IDS.index(vehicle_id)
            driver_id = self.pick(
                "0",
                "0",
                "0",
                "",
                None,
                vehicle_id,
                str(vehicle_index // 2),
                f"d{(vehicle_index + 1) // 6}",
            )
            ingested_ms = start_ms + self.pick(
                0, 1, HOUR, HOUR, DAY, DAY + 1, 7 * DAY, 8 * DAY, -9 * DAY
            )
            distance = self.maybe(self.pick(0, 500, 12_345))
            return (
                vehicle_id,
                self.maybe(start_ms, 0.05),
                self.maybe(start_ms + duration_ms),
                driver_id,
                distance,
                ms_to_utc(ingested_ms),
            )

        return self.with_repeats([make_trip() for _ in range(900)])

    def behavior(self):
        behavior_type = self.pick(
            "harshAccel",
            "harshBrake",
            "HarshBrake",
            "harshTurn",
            "maxSpeed",
            "tag_id",
            "É.`x",
        )
        return self.maybe(behavior_type), self.maybe(self.randint(0, 9))

    def speeding(self):
        speeding_type = self.pick(
            "light", "moderate", "heavy", "maxSpeed", "maxSpeed", "maxspeed"
        )
        return self.maybe(speeding_type), self.maybe(1800 * self.randint(0, 999))

    def measures(self):
        drive_ms = self.maybe(self.pick(0, 1800, 1800 * self.randint(0, 99_999)))
        return (
            self.maybe(self.randint(0, 10) * 10, 0.05),
            drive_ms,
            self.maybe(self.pick(0, 1, 123_456)),
        )

    def events(self):
        return self.some(self.behavior, 4), self.some(self.speeding, 3)

    def tag_scores(self):
        periods = [period_bounds_iso(period) for period in WEEKS + RANGES] + [
            ("soon", "2022-02-30T05:59:59.000Z")
        ]
        return self.with_repeats(
            [
                (tag_id, score_type, *period, *self.measures(), *self.events())
                for tag_id in [*TAG_IDS, "gone"]
                for score_type in ("vehicle", "driver")
                for period in periods
                if self.random() < 0.9
            ]
        )

    def list_record(self, endpoint):
        def make_tag(tag_id, name, parent_id):
            return self.record(id=tag_id, name=name, parentTagId=parent_id)

        if endpoint == "tags":
            return make_tag(*self.tag_copy())
        if endpoint == "vehicles":
            tags = self.some(lambda: make_tag(*self.tag_copy()), 3)
            return self.record(
                id=self.choice(VEHICLE_IDS), name=self.maybe(" unit Ñ"), tags=tags
            )
        score, drive_ms, meters = self.measures()
        behavior_fields = ("behaviorType", "count")
        speeding_fields = ("speedingType", "durationMilliseconds")
        return self.record(tagId=self.choice(GROUP_IDS + TAG_IDS)) | {
            "tagScore": self.pick(
                score, score, "n/a", "85", 85.5, True, [1], {"value": 1}
            ),
            "driveTimeMilliseconds": drive_ms,
            "behaviors": self.some(
                lambda: dict(zip(behavior_fields, self.behavior())), 3
            ),
            "speeding": self.some(
                lambda: dict(zip(speeding_fields, self.speeding())), 3
            ),
            "driveDistanceMeters": self.pick(meters, meters, "far"),
        }

    def list_pages(self):
        rows = []
        for scan_id in range(45):
            endpoint = self.pick("tags", "vehicles", "tag_scores")
            request = (
                ("vehicle", *period_bounds_iso(WEEKS[-1]))
                if endpoint == "tag_scores"
                else (None,) * 3
            )
            num_pages = self.randint(1, 7)
            pages = [*range(num_pages), *self.choices(range(num_pages), k=3)]
            if self.random() < 0.5:
                self.shuffle(pages)
            for page in pages:
                next_cursor = (
                    str(page + 1)
                    if self.random() < 0.8
                    else self.pick("", None, "1", "2", "4")
                )
                has_next_field = {
                    self.pick("hasNextPage", "has_next_page"): page + 1 < num_pages
                    or self.random() < 0.3
                }
                data = self.some(
                    lambda: self.pick(7, *[self.list_record(endpoint)] * 20), 4
                )
                body = self.record(
                    data=data, pagination={"endCursor": next_cursor, **has_next_field}
                )
                response = (
                    self.choice(BAD_RESPONSES)
                    if self.random() < 0.15
                    else (200, json.dumps(body))
                )
                request_params = [self.maybe(param, 0.03) for param in request]
                cursor = str(page) if page else None
                rows.append(
                    (
                        len(rows),
                        scan_id // 2,
                        endpoint,
                        *request_params,
                        cursor,
                        *self.attempt(),
                        *response,
                    )
                )
        return self.with_repeats(rows)

    def attempt(self):
        return self.randint(1, 3), datetime(2023, 1, 23, 23) + timedelta(
            minutes=5 * self.randint(0, 20)
        )

    def trip_pages(self):
        def make_trip():
            start_ms = self.instant()
            driver_id = self.pick("0", "0", "", None, "7")
            return self.record(
                startMs=start_ms,
                endMs=start_ms + HOUR,
                driverId=driver_id,
                distanceMeters=500,
                x={},
            )

        rows = []
        for request_id in range(90):
            request = (
                request_id,
                self.choice(VEHICLE_IDS + ["7"] * 9),
                *period_bounds_ms(self.choice(WEEKS[-3:])),
            )
            for attempt in self.sample(range(1, 5), self.randint(1, 3)):
                ok_response = (
                    200,
                    json.dumps(self.record(trips=self.some(make_trip, 5))),
                )
                response = (
                    self.choice(BAD_RESPONSES) if self.random() < 0.5 else ok_response
                )
                rows.append((*request, attempt, self.attempt()[1], *response))
        return self.with_repeats(rows)

    def report_runs(self):
        def make_date_args():
            return [
                self.pick("1", "009", "30", "31"),
                self.pick("10", "11", "02"),
                "2022",
            ]

        def make_run_args():
            args = make_date_args() + make_date_args()
            if self.random() < 0.3:
                args[self.randrange(6)] = self.pick(
                    None, "", "0", "-1", "1\n", "٣", "1.0", "9" * 30, "10000"
                )
            return self.pick([], [], args, args, args, args, args[:5], [*args, "1"])

        return [
            (run_id, ms_to_utc(self.instant()), make_run_args())
            for run_id in range(150)
        ]

    def loaded_rows(self):
        days = ["2022-09-11", "2022-10-09", "2022-10-25", "2022-10-30", "2022-12-11"]
        return [
            (
                datetime.fromisoformat(
                    f"{self.choice(days)} {self.pick(22, 23)}:59:59"
                ),
                self.choice(GROUP_IDS),
                self.maybe(self.pick("EC-01", "EC-02")),
                self.maybe(datetime(2023, 1, self.randint(1, 2)), 0.3),
            )
            for _ in range(40)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    generator = _EdgeCaseGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, getattr(generator, name)()),
            output_dir / f"{name}.parquet",
        )


def write_empty_tables(output_dir: Path) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(build_arrow_table(schema, []), output_dir / f"{name}.parquet")
