"""Predict which trips are likely to have no assigned driver.

A vehicle's own history is the strongest predictor. A logistic regression combines it with the
trip's start time and length.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.functions.assignment import is_unassigned
from roadtally.functions.units import MS_PER_MINUTE
from roadtally.models.linear import LinearModel, fit_log_odds
from roadtally.operators.skew import lookup_join
from roadtally.operators.trips import TRIP_KEY, filter_trips_with_start
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.workspace import materialize, materialize_with_metrics

# Each vehicle's unassigned rate is smoothed with a prior of this many trips at the fleet rate.
_PRIOR_TRIPS = 8
# Inclusive lower bounds of the buckets for each trip feature.
_BUCKET_BOUNDARIES = {
    "hour": (5, 12, 20),
    "weekday": (5,),
    "minutes": (0.001, 4, 8, 15, 60),
    "km": (0.001, 2, 20),
}


def label_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per trip with bucketized features, labelled `unassigned` if any of its source rows was."""
    raw_features = {
        "hour": localtime.local_hour("start_ms", rules.zone),
        "weekday": F.weekday(localtime.local_date("start_ms", rules.zone)),
        "minutes": (F.max("end_ms") - F.col("start_ms")) / MS_PER_MINUTE,
        "km": F.max("distance_meters") / 1000,
    }
    buckets = {
        name: sum(
            (F.col(name) >= boundary).eqNullSafe(True).cast("byte")
            for boundary in boundaries
        )
        for name, boundaries in _BUCKET_BOUNDARIES.items()
    }
    return (
        filter_trips_with_start(trips)
        .groupBy(*TRIP_KEY)
        .agg(
            F.bool_or(is_unassigned(rules)).alias("unassigned"),
            *(value.alias(name) for name, value in raw_features.items()),
        )
        .withColumns(buckets)
    )


def _smoothed_log_odds(
    unassigned_count: Column, trip_count: Column, fleet_rate: float
) -> Column:
    """Return the log-odds of a vehicle's smoothed unassigned rate."""
    rate = (unassigned_count + _PRIOR_TRIPS * fleet_rate) / (trip_count + _PRIOR_TRIPS)
    return F.log(rate / (1 - rate))


def _build_features() -> dict[str, Column]:
    indicators = {
        f"{name} from {boundary}": F.col(name) == bucket
        for name, boundaries in _BUCKET_BOUNDARIES.items()
        for bucket, boundary in enumerate(boundaries, start=1)
    }
    return {"record": F.col("record"), **indicators}


@dataclass(frozen=True)
class UnassignedModel:
    """A table of historical trip counts per vehicle, and the weights that convert them to a probability."""

    records: DataFrame
    fleet_rate: float
    weights: LinearModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "UnassignedModel":
        """Fit on the output of `label_trips`.

        Each trip's own label is excluded from its vehicle's history (leave-one-out encoding). Trips
        with identical features are aggregated into weighted rows: at most a few hundred per vehicle,
        then a table of bounded size for the solver to iterate over.
        """
        unassigned_count = F.col("unassigned").cast("int") * F.col("count")
        bucket_counts, metrics = materialize_with_metrics(
            examples.groupBy("vehicle_id", *_BUCKET_BOUNDARIES, "unassigned").count(),
            trips=F.coalesce(F.sum("count"), F.lit(0)),
            unassigned=F.coalesce(F.sum(unassigned_count), F.lit(0)),
        )
        fleet_rate = (metrics["unassigned"] + 1) / (metrics["trips"] + 2)
        vehicle_history = bucket_counts.groupBy("vehicle_id").agg(
            F.sum(unassigned_count).alias("past_unassigned"),
            F.sum("count").alias("past_trips"),
        )
        if metrics["unassigned"] in (0, metrics["trips"]):
            return cls(
                vehicle_history,
                fleet_rate,
                LinearModel(math.log(fleet_rate / (1 - fleet_rate)), {}),
            )

        leave_one_out_unassigned = F.col("past_unassigned") - F.col("unassigned").cast(
            "int"
        )
        vehicle_log_odds = F.round(
            _smoothed_log_odds(
                leave_one_out_unassigned, F.col("past_trips") - 1, fleet_rate
            ),
            1,
        )
        weighted_examples = materialize(
            bucket_counts.join(vehicle_history, "vehicle_id")
            .groupBy(
                vehicle_log_odds.alias("record"), *_BUCKET_BOUNDARIES, "unassigned"
            )
            .agg(F.sum("count").alias("trips"))
        )
        weights = fit_log_odds(
            weighted_examples, _build_features(), F.col("unassigned"), F.col("trips")
        )
        return cls(vehicle_history, fleet_rate, weights)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return a `probability` for each row from `label_trips`. Unseen vehicles fall back to the fleet rate."""
        vehicle_log_odds = _smoothed_log_odds(
            F.col("past_unassigned"), F.col("past_trips"), self.fleet_rate
        )
        return (
            lookup_join(examples, self.records, "vehicle_id", "left")
            .fillna(0, ["past_unassigned", "past_trips"])
            .withColumn("record", vehicle_log_odds)
            .withColumn(
                "probability", 1 / (1 + F.exp(-self.weights.apply(_build_features())))
            )
            .select(*TRIP_KEY, "unassigned", "probability")
        )


def predict_unassigned(
    trips: DataFrame, split_day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on the trips before `split_day` (local time) and score all trips from that day on."""
    is_training = F.col("start_ms") < localtime.day_start_ms(
        F.lit(split_day), rules.zone
    )
    model = UnassignedModel.fit(label_trips(trips.filter(is_training), rules))
    return model.predict(label_trips(trips.filter(~is_training), rules))
