from datetime import date

import pytest

from roadtally import Rules
from roadtally.operators import groups
from tests.small_fleet import SCORES, TAGS, TRIPS, VEHICLES, fleet
from tests.support import collect_sorted_rows


def test_group_membership_uses_only_parent_of_first_tag():
    inputs = fleet()
    members = collect_sorted_rows(
        groups.get_group_members(inputs.vehicles, inputs.tags), "vehicle_id", "group_id"
    )
    assert members == [
        ("101", "1"),
        ("102", "1"),
        ("103", "2"),
        ("108", "3"),
        ("109", "1"),
    ]


def test_ungrouped_vehicles_are_included_when_label_is_in_group_names():
    inputs = fleet()
    rules = Rules(
        group_names=("EC-01", "EC-02", "EC-03", "rest"), ungrouped_label="rest"
    )
    members_df = groups.get_group_members(inputs.vehicles, inputs.tags, rules).filter(
        "group_name = 'rest'"
    )
    assert collect_sorted_rows(members_df, "vehicle_id") == [
        ("104",),
        ("105",),
        ("106",),
        ("107",),
    ]
