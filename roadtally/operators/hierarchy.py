"""Operators over the full tag hierarchy. The scorecard itself uses only a tag's direct parent."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.assignment import trip_count_rollup_aggs
from roadtally.operators.assignment import count_by_vehicle
from roadtally.operators.graph import compute_ancestor_closure, find_cycle_nodes
from roadtally.operators.groups import explode_vehicle_tags
from roadtally.operators.skew import lookup_join
from roadtally.rules import DEFAULT_RULES, Rules


def _get_parent_links(tags: DataFrame) -> DataFrame:
    return tags.select(
        F.col("id").alias("node"), F.col("parent_tag_id").alias("parent")
    )


def get_tag_ancestors(tags: DataFrame) -> DataFrame:
    """Pair every tag with each of its ancestors that exists in `tags`, and with itself at depth 0."""
    ancestor_lookup = tags.select(
        F.col("id").alias("ancestor_id"),
        F.col("name").alias("ancestor_name"),
        F.isnull("parent_tag_id").alias("is_root"),
    )
    paths = compute_ancestor_closure(_get_parent_links(tags)).withColumnsRenamed(
        {"node": "tag_id", "ancestor": "ancestor_id"}
    )
    return lookup_join(paths, ancestor_lookup, "ancestor_id").select(
        "tag_id", "ancestor_id", "ancestor_name", "depth", "is_root"
    )


def subtree_assignment(
    trips: DataFrame, vehicles: DataFrame, tags: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the vehicles and trips in each tag's subtree, using all of a vehicle's tags at any depth.

    A vehicle counts once per tag, even if several paths lead to that tag.
    """
    vehicle_tags = explode_vehicle_tags(vehicles).select("vehicle_id", "tag_id")
    tag_ancestors = get_tag_ancestors(tags).select("tag_id", "ancestor_id")
    return (
        lookup_join(vehicle_tags, tag_ancestors, "tag_id")
        .select("vehicle_id", F.col("ancestor_id").alias("tag_id"))
        .distinct()
        .join(count_by_vehicle(trips, rules=rules), "vehicle_id", "left")
        .fillna(0)
        .groupBy("tag_id")
        .agg(F.count("*").alias("vehicles"), *trip_count_rollup_aggs())
    )


def _normalize_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def find_tag_problems(tags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per tag and data quality `problem` that silently distorts the scorecard or roll-ups.

    `look_alike`: differs from a group name only in case, spaces or punctuation, so it is not reported.
    `shared_name`: shares its name with another group, so their trips are combined.
    `unlisted_parent`: its parent is missing from `tags`. `in_loop`: it is part of a cycle.
    """
    cycle_tags = find_cycle_nodes(_get_parent_links(tags)).toDF("tag_id")
    tags = tags.withColumnsRenamed({"id": "tag_id", "name": "tag_name"})
    is_group = F.col("tag_name").isin(*rules.group_names)
    matches_normalized_name = _normalize_name(F.col("tag_name")).isin(
        *(_normalize_name(F.lit(n)) for n in rules.group_names)
    )
    duplicate_names = (
        tags.filter(is_group).groupBy("tag_name").count().filter(F.col("count") > 1)
    )

    parent_ids = tags.select("parent_tag_id").dropna().distinct()
    missing_parents = parent_ids.join(
        tags.select(F.col("tag_id").alias("parent_tag_id")),
        "parent_tag_id",
        "left_anti",
    )
    tags_by_problem = {
        "look_alike": tags.filter(matches_normalized_name & ~is_group),
        "shared_name": tags.filter(is_group).join(
            duplicate_names, "tag_name", "left_semi"
        ),
        "unlisted_parent": lookup_join(tags, missing_parents, "parent_tag_id"),
        "in_loop": tags.join(cycle_tags, "tag_id", "left_semi"),
    }
    problem_dfs = (
        df.select(*tags.columns, F.lit(problem).alias("problem"))
        for problem, df in tags_by_problem.items()
    )
    return reduce(DataFrame.union, problem_dfs)
