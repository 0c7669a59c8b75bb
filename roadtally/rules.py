"""Business rules shared by all reports."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Reporting configuration. The defaults produce the published scorecard.

    Attributes:
        zone: The time zone whose calendar days define a reporting period.
        group_names: Tag names that identify the reporting groups, matched exactly.
        events: The safety events that get a column in wide tables.
        score_type: The API score type to report.
        top_speed_type: The only speeding type that counts as a safety event.
        no_driver_id: The sentinel driver id that the API returns when no driver signed in.
        ungrouped_label: The group name shown for vehicles that belong to no group.
        null_is_assigned: Whether a trip with a null driver id counts as assigned.
        keep_eventless: Whether to report scores that have no safety events.
        fixed_offset_hours: If set, express cutoff timestamps this many hours behind UTC instead of
            in `zone`, for targets whose consumers expect a fixed offset.
    """

    zone: str = "America/Mexico_City"
    group_names: tuple[str, ...] = (
        "EC-01",
        "EC-02",
        "EC-03",
        "EC-05",
        "EC-08",
        "EC-10",
    )
    events: tuple[str, ...] = ("harshAccel", "harshBrake", "harshTurn", "maxSpeed")
    score_type: str = "vehicle"
    top_speed_type: str = "maxSpeed"
    no_driver_id: str = "0"
    ungrouped_label: str = "Sin Parent Tag"
    null_is_assigned: bool = True
    keep_eventless: bool = False
    fixed_offset_hours: int | None = None


DEFAULT_RULES = Rules()
