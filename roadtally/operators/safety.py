"""Analyses of weekly safety scores, on their own and joined with trips.

Windows partitioned by tag hold one row per week or behavior type, never one per input row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.assignment import trip_count_rollup_aggs
from roadtally.functions.nested import behavior_count, speeding_ms
from roadtally.functions.units import METERS_PER_KM, hours, safe_divide
from roadtally.operators import assignment
from roadtally.operators.groups import get_primary_tags
from roadtally.operators.scores import weekly_scores
from roadtally.operators.trips import TRIP_KEY, with_week_start
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.workspace import materialize

# Maps the API's speeding types, in increasing severity, to their duration columns.
SEVERITY_COLUMNS = {
    "light": "light_hours",
    "moderate": "moderate_hours",
    "heavy": "heavy_hours",
    "maxSpeed": "max_speed_hours",
}

_TAG_WEEK_KEY = ["week_start", "tag_id"]


def events_per_distance(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute events per 1,000 km for each tag and behavior, over all weeks with a positive distance.

    Each week's distance is kept only on its first exploded entry to avoid double counting.
    """
    active_scores_df = scores.filter(F.col("drive_distance_meters") > 0)
    entries_df = weekly_scores(
        active_scores_df, "drive_distance_meters", "behaviors", rules=rules
    ).select(
        "tag_id",
        "drive_distance_meters",
        F.posexplode_outer("behaviors").alias("index", "entry"),
    )
    first_entry_meters = F.when(
        F.coalesce("index", F.lit(0)) == 0, F.col("drive_distance_meters")
    )
    return (
        entries_df.groupBy("tag_id", "entry.behavior_type")
        .agg(
            F.coalesce(F.sum("entry.count"), F.lit(0)).alias("event_count"),
            F.sum(first_entry_meters).alias("meters"),
        )
        .withColumn(
            "drive_km",
            F.sum("meters").over(Window.partitionBy("tag_id")) / METERS_PER_KM,
        )
        .withColumn("per_1000_km", 1000.0 * F.col("event_count") / F.col("drive_km"))
        .filter(F.isnotnull("behavior_type"))
        .drop("meters")
    )


def speeding_shares(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute speeding hours by severity and their combined share of driving time, per tag and week."""
    share = safe_divide(
        speeding_ms(*SEVERITY_COLUMNS), F.col("drive_time_milliseconds")
    )
    return weekly_scores(
        scores,
        *(
            hours(speeding_ms(severity)).alias(column)
            for severity, column in SEVERITY_COLUMNS.items()
        ),
        share.alias("speeding_share"),
        rules=rules,
    )


def rank_sibling_tags(
    scores: DataFrame, tags: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the tags under each parent by weekly score. Ties share a rank.

    Ranks are derived from a score histogram per parent and week, so a parent with a very large
    number of children is never sorted in a single task.
    """
    weekly_df = materialize(
        weekly_scores(scores.dropna(subset="tag_score"), "tag_score", rules=rules)
    )
    parents_df = tags.select(F.col("id").alias("tag_id"), "parent_tag_id").dropna()
    child_scores_df = weekly_df.join(parents_df, "tag_id")
    sibling_window = Window.partitionBy("week_start", "parent_tag_id")
    cumulative_count = F.sum("tied").over(sibling_window.orderBy(F.desc("tag_score")))
    parent_scores_df = weekly_df.withColumnsRenamed(
        {"tag_id": "parent_tag_id", "tag_score": "parent_score"}
    )
    ranks_df = (
        child_scores_df.groupBy("week_start", "parent_tag_id", "tag_score")
        .agg(F.count("*").alias("tied"))
        .withColumn("place", (cumulative_count - F.col("tied") + 1).cast("int"))
        .withColumn("competitors", F.sum("tied").over(sibling_window))
        .join(parent_scores_df, ["week_start", "parent_tag_id"], "left")
    )
    return child_scores_df.join(
        ranks_df, ["week_start", "parent_tag_id", "tag_score"]
    ).select(
        *_TAG_WEEK_KEY,
        "parent_tag_id",
        "tag_score",
        "place",
        "competitors",
        (F.col("tag_score") - F.col("parent_score")).alias("gap_to_parent"),
    )


def find_decline_streaks(
    scores: DataFrame, min_declines: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each tag's streaks of at least `min_declines` consecutive week-over-week score declines."""
    tag_window = Window.partitionBy("tag_id").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(tag_window)) == 7
    is_decline = is_consecutive & (F.col("tag_score") < F.col("previous_score"))
    return (
        weekly_scores(scores, "tag_score", rules=rules)
        .withColumn("previous_score", F.lag("tag_score").over(tag_window))
        .withColumn("fell", is_decline.eqNullSafe(True))
        .withColumn("streak", F.count_if(~F.col("fell")).over(tag_window))
        .filter("fell")
        .groupBy("tag_id", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("falls"),
            F.max("previous_score").alias("score_before"),
            F.min("tag_score").alias("score_after"),
        )
        .filter(F.col("falls") >= min_declines)
        .drop("streak")
    )


def _tag_assignment(trips: DataFrame, vehicles: DataFrame, rules: Rules) -> DataFrame:
    counts_df = assignment.count_by_vehicle(
        with_week_start(trips, rules), "week_start", rules=rules
    )
    return assignment.roll_up(
        counts_df, get_primary_tags(vehicles).dropna(subset="tag_id"), *_TAG_WEEK_KEY
    )


def tag_scorecard(
    trips: DataFrame,
    vehicles: DataFrame,
    scores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return weekly assignment and safety metrics for tags that have a score or are a vehicle's primary tag."""
    weekly_df = weekly_scores(
        scores, "tag_score", behavior_count().alias("behavior_count"), rules=rules
    )
    return _tag_assignment(trips, vehicles, rules).join(
        weekly_df, _TAG_WEEK_KEY, "full"
    )


def assignment_per_band(
    trips: DataFrame,
    vehicles: DataFrame,
    scores: DataFrame,
    band_width: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the assignment ratio over all tag-weeks in each score band."""
    band = F.col("tag_score") - F.pmod("tag_score", band_width)
    weekly_df = weekly_scores(
        scores.dropna(subset="tag_score"), band.alias("score_band"), rules=rules
    )
    return (
        _tag_assignment(trips, vehicles, rules)
        .join(weekly_df, _TAG_WEEK_KEY)
        .groupBy("score_band")
        .agg(F.count("*").alias("tag_weeks"), *trip_count_rollup_aggs())
    )


def reconcile_distance(
    trips: DataFrame,
    vehicles: DataFrame,
    scores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the API's weekly distance per tag with the distance of the ingested trips.

    A vehicle counts once toward a tag if it has that tag or one of its children.
    """
    deduplicated_df = trips.groupBy(*TRIP_KEY).agg(
        F.max("distance_meters").alias("meters")
    )
    vehicle_totals_df = (
        with_week_start(deduplicated_df, rules)
        .groupBy("vehicle_id", "week_start")
        .agg(F.count("*").alias("trips"), F.sum("meters").alias("meters"))
    )
    tag_ids = F.array_compact(
        F.array_union(F.col("tags.id"), F.col("tags.parent_tag_id"))
    )
    vehicle_tags_df = vehicles.select(
        F.col("id").alias("vehicle_id"), tag_ids.alias("tag_ids")
    )
    tag_totals_df = (
        vehicle_totals_df.join(
            vehicle_tags_df.dropDuplicates(["vehicle_id"]), "vehicle_id"
        )
        .withColumn("tag_id", F.explode("tag_ids"))
        .groupBy("tag_id", "week_start")
        .agg(F.sum("trips").alias("trips"), F.sum("meters").alias("trip_meters"))
    )
    return (
        weekly_scores(
            scores, F.col("drive_distance_meters").alias("score_meters"), rules=rules
        )
        .join(tag_totals_df, ["tag_id", "week_start"], "left")
        .fillna(0, ["trips", "trip_meters"])
        .withColumn(
            "coverage", safe_divide(F.col("trip_meters"), F.col("score_meters"))
        )
    )
