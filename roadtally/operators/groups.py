"""Reporting groups and their vehicle membership."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.nested import first_tag_field
from roadtally.operators.skew import lookup_join
from roadtally.rules import DEFAULT_RULES, Rules

MAX_INLINED_GROUPS = 200


def filter_reporting_groups(tags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the tags whose name exactly matches a reporting group. Several tags may share one name."""
    return tags.filter(F.col("name").isin(*rules.group_names)).select(
        F.col("id").alias("group_id"), F.col("name").alias("group_name")
    )


def _select_placements(vehicles: DataFrame) -> DataFrame:
    return vehicles.select(
        F.col("id").alias("vehicle_id"),
        F.col("name").alias("vehicle_name"),
        first_tag_field("id").alias("tag_id"),
        first_tag_field("name").alias("tag_name"),
        first_tag_field("parent_tag_id").alias("parent_tag_id"),
    )


def get_primary_tags(vehicles: DataFrame) -> DataFrame:
    """Return one row per vehicle, with the id, name and parent of its first tag."""
    return _select_placements(vehicles).dropDuplicates(["vehicle_id"])


class Groups:
    """A lookup of the reporting groups, optimized for joins against large tables.

    The tag table grows with the fleet, so Spark cannot estimate how few groups it holds, and would
    shuffle vehicles and scores on a few heavily skewed keys. The groups are therefore collected
    first. Up to `MAX_INLINED_GROUPS` are inlined as literals, which need no shuffle and allow predicate
    pushdown. Larger sets are joined with `lookup_join`, which checks their size and salts hot keys.
    """

    def __init__(self, tags: DataFrame, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self._table = filter_reporting_groups(tags, rules)
        group_rows = self._table.take(MAX_INLINED_GROUPS + 1)
        self._names = (
            dict(sorted(group_rows))
            if 0 < len(group_rows) <= MAX_INLINED_GROUPS
            else None
        )

    @cached_property
    def _name_by_id(self) -> Column:
        return F.create_map(
            *(F.lit(value) for pair in self._names.items() for value in pair)
        )

    def attach(self, df: DataFrame, id_column: str, how: str = "inner") -> DataFrame:
        """Add `group_id` and `group_name` by an inner or left join on `id_column`."""
        tag_id = F.col(id_column)
        if self._names is None:
            group_lookup = self._table.withColumn(id_column, F.col("group_id"))
            return lookup_join(df, group_lookup, id_column, how).select(
                *df.columns, "group_id", "group_name"
            )
        is_group = tag_id.isin(*self._names)
        return (df if how == "left" else df.filter(is_group)).withColumns(
            {
                "group_id": F.when(is_group, tag_id),
                "group_name": self._name_by_id[tag_id],
            }
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Cross join `df` with the groups."""
        if self._names is None:
            group_names = F.lit(sorted(set(self.rules.group_names))).cast(
                "array<string>"
            )
            return lookup_join(
                df.withColumn("group_name", F.explode(group_names)),
                self._table,
                "group_name",
            )
        return df.select(
            "*", F.explode(self._name_by_id).alias("group_id", "group_name")
        )

    def label(self, vehicles: DataFrame) -> DataFrame:
        """Return one row per vehicle with its group, defaulting to the ungrouped label."""
        return self._place(vehicles, "left").fillna(
            {"group_name": self.rules.ungrouped_label}
        )

    def members(self, vehicles: DataFrame) -> DataFrame:
        """Return one row per vehicle covered by the scorecard.

        A vehicle's group is the parent in its embedded copy of its first tag; later tags and
        higher ancestors are ignored. Ungrouped vehicles are included only if their label is among the
        group names. The result is partitioned by vehicle, ready to be joined to trips.
        """
        if self.rules.ungrouped_label in self.rules.group_names:
            return self.label(vehicles)
        return self._place(vehicles, "inner")

    def _place(self, vehicles: DataFrame, how: str) -> DataFrame:
        vehicle_groups = self.attach(_select_placements(vehicles), "parent_tag_id", how)
        return vehicle_groups.drop("parent_tag_id").dropDuplicates(["vehicle_id"])


def get_group_members(
    vehicles: DataFrame, tags: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return `Groups.members`, as a shortcut for jobs that do not reuse the `Groups` instance."""
    return Groups(tags, rules).members(vehicles)


def explode_vehicle_tags(vehicles: DataFrame) -> DataFrame:
    """Explode each vehicle row's tag array to one row per tag, with its 1-based `position`.

    A vehicle without tags produces one row at position 0.
    """
    exploded = vehicles.select(
        "id", "name", F.posexplode_outer("tags").alias("index", "entry")
    )
    return exploded.select(
        F.col("id").alias("vehicle_id"),
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        F.col("name").alias("vehicle_name"),
        F.col("entry.id").alias("tag_id"),
        F.col("entry.name").alias("tag_name"),
        "entry.parent_tag_id",
    )


def coverage(trips: DataFrame, vehicles: DataFrame, groups: Groups) -> DataFrame:
    """Report whether each vehicle in `vehicles` or `trips` is counted in the scorecard, and if not, why."""
    vehicle_tags = explode_vehicle_tags(vehicles)
    for id_column, flag_column in (
        ("parent_tag_id", "under_group"),
        ("tag_id", "is_group"),
    ):
        joined = groups.attach(vehicle_tags, id_column, "left")
        vehicle_tags = joined.withColumn(flag_column, F.isnotnull("group_id")).drop(
            "group_id", "group_name"
        )
    is_first_tag = F.col("position") == 1
    is_later_tag = F.col("position") > 1
    is_under_group = F.col("under_group")
    is_group = F.col("is_group")
    status = (
        F.when(F.max("position") == 0, "no_tags")
        .when(F.bool_or(is_first_tag & is_under_group), "counted")
        .when(F.bool_or(is_first_tag & is_group), "tag_is_group")
        .when(F.bool_or(is_later_tag & (is_under_group | is_group)), "later_tag")
        .otherwise("outside")
    )
    vehicle_statuses = vehicle_tags.groupBy("vehicle_id").agg(status.alias("status"))
    trip_counts = trips.groupBy("vehicle_id").agg(F.count("*").alias("trips"))
    return vehicle_statuses.join(trip_counts, "vehicle_id", "full").fillna(
        {"status": "unlisted", "trips": 0}
    )


def find_stale_tag_copies(vehicles: DataFrame, tags: DataFrame) -> DataFrame:
    """Find the tag copies embedded in vehicles that are `unknown`, `moved` or `renamed` in the tag table."""
    tag_lookup = tags.select(
        F.col("id").alias("tag_id"),
        F.col("name").alias("listed_name"),
        F.col("parent_tag_id").alias("listed_parent_id"),
        F.lit(True).alias("is_listed"),
    )
    problem = (
        F.when(F.isnull("is_listed"), "unknown")
        .when(~F.equal_null("parent_tag_id", "listed_parent_id"), "moved")
        .when(~F.equal_null("tag_name", "listed_name"), "renamed")
    )
    embedded_tags = (
        explode_vehicle_tags(vehicles)
        .drop("vehicle_name")
        .filter(F.isnotnull("tag_id"))
    )
    return (
        lookup_join(embedded_tags, tag_lookup, "tag_id", "left")
        .select(
            "vehicle_id",
            "position",
            "tag_id",
            problem.alias("problem"),
            F.col("parent_tag_id").alias("copy_parent_id"),
            "listed_parent_id",
        )
        .filter(F.isnotnull("problem"))
        .distinct()
    )
