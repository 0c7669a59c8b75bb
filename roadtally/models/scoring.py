"""Estimate the service's safety score, whose formula is not published.

The model assumes that each event per unit distance and each share of time spent speeding reduces
the score by a fixed fraction, so the log of the score is linear in these rates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.units import METERS_PER_KM
from roadtally.models.linear import LinearModel, fit_least_squares
from roadtally.operators.scores import SCORE_KEY
from roadtally.workspace import materialize_with_metrics

BEST_SCORE = 100

# Rates over shorter distances than this are noisy, so they are down-weighted in the fit.
_MIN_RELIABLE_KM = 50


def _filter_driven_scores(scores: DataFrame) -> DataFrame:
    has_driving = (F.col("drive_time_milliseconds") > 0) & (
        F.col("drive_distance_meters") > 0
    )
    return scores.filter(has_driving).distinct()


def _build_features() -> Column:
    """Build a named rate feature for every entry in `behaviors` and `speeding`, regardless of its type."""

    def build_rates(
        array_col: str,
        type_field: str,
        amount_field: str,
        name_format: str,
        exposure: Column,
    ) -> Column:
        def to_rate(entry: Column) -> Column:
            name = F.format_string(
                name_format, F.coalesce(entry[type_field], F.lit("untyped"))
            )
            return F.struct(
                name.alias("name"), (entry[amount_field] / exposure).alias("value")
            )

        return F.coalesce(F.transform(array_col, to_rate), F.array())

    thousand_km = F.col("drive_distance_meters") / (1000 * METERS_PER_KM)
    drive_ms = F.col("drive_time_milliseconds")
    return F.concat(
        build_rates(
            "behaviors", "behavior_type", "count", "%s per 1,000 km", thousand_km
        ),
        build_rates(
            "speeding",
            "speeding_type",
            "duration_milliseconds",
            "share of %s speeding",
            drive_ms,
        ),
    )


@dataclass(frozen=True)
class ScoreModel:
    """A log-linear model with one weight per behavior type and speeding type."""

    weights: LinearModel

    @classmethod
    def fit(cls, scores: DataFrame) -> "ScoreModel":
        """Fit on the distinct rows that have a score and positive driving time and distance."""
        log_score = F.log(F.greatest("tag_score", F.lit(1)))
        examples, metrics = materialize_with_metrics(
            _filter_driven_scores(scores.dropna(subset="tag_score")).drop(*SCORE_KEY),
            varies=F.min(log_score) < F.max(log_score),
            typical=F.coalesce(F.avg(log_score), F.log(F.lit(BEST_SCORE))),
        )
        if not metrics["varies"]:
            return cls(LinearModel(metrics["typical"], {}))

        reliability = F.least(
            F.col("drive_distance_meters") / (_MIN_RELIABLE_KM * METERS_PER_KM),
            F.lit(1),
        )
        sample_weight = (reliability * F.exp(log_score) / BEST_SCORE) ** 2
        return cls(
            fit_least_squares(examples, _build_features(), log_score, sample_weight)
        )

    def predict(self, scores: DataFrame) -> DataFrame:
        """Return a `predicted_score` for each distinct row with positive driving time and distance."""
        prediction = F.least(
            F.exp(self.weights.apply_sparse(_build_features())), F.lit(BEST_SCORE)
        )
        return _filter_driven_scores(scores).select(
            *SCORE_KEY, "tag_score", prediction.alias("predicted_score")
        )
