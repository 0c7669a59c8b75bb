"""Fleet composition queries: reporting groups, vehicle membership and the tag hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import groups, hierarchy
from roadtally.queries import sql_parts as sql
from roadtally.sources.tables import Tables


def reporting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags used as reporting groups in the scorecard."""
    return groups.filter_reporting_groups(Tables(spark, data_dir).tags)


REPORTING_GROUPS_SQL = f"WITH {sql.GROUPS_CTE} FROM reporting"


def vehicle_primary_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle with the ID, name and parent of its primary (first) tag."""
    return groups.get_primary_tags(Tables(spark, data_dir).vehicles)


VEHICLE_PRIMARY_TAG_SQL = f"WITH {sql.PRIMARY_TAGS_CTE} FROM placed"


def vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles included in the scorecard, each with its reporting group."""
    tables = Tables(spark, data_dir)
    return groups.get_group_members(tables.vehicles, tables.tags)


VEHICLE_GROUPS_SQL = f"WITH {sql.MEMBERS_CTE} FROM members"


def vehicle_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trip count and scorecard status (counted, or the exclusion reason)."""
    tables = Tables(spark, data_dir)
    return groups.coverage(tables.trips, tables.vehicles, groups.Groups(tables.tags))


VEHICLE_COVERAGE_AUDIT_SQL = f"""
WITH {sql.GROUPS_CTE},
listed AS (
    SELECT DISTINCT id AS vehicle_id,
        CASE WHEN coalesce(len(tags), 0) = 0 THEN 'no_tags'
             WHEN list_contains(ids, tags[1].parent_tag_id) THEN 'counted'
             WHEN list_contains(ids, tags[1].id) THEN 'tag_is_group'
             WHEN list_has_any(ids, flatten([[t.id, t.parent_tag_id] FOR t IN tags[2:]])) THEN 'later_tag'
             ELSE 'outside' END AS verdict
    FROM fleet_vehicles, (SELECT list(group_id) AS ids FROM reporting)
)
SELECT vehicle_id, coalesce(verdict, 'unlisted') AS status, coalesce(n, 0) AS trips
FROM listed FULL JOIN (SELECT vehicle_id, count(*) AS n FROM fleet_trips GROUP BY ALL) USING (vehicle_id)
"""


def stale_tag_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalized tags on vehicle records that do not match the tag table."""
    tables = Tables(spark, data_dir)
    return groups.find_stale_tag_copies(tables.vehicles, tables.tags)


STALE_TAG_COPIES_SQL = """
WITH entries AS (
    SELECT id AS vehicle_id, generate_subscripts(tags, 1)::INT AS position, unnest(tags) AS entry
    FROM fleet_vehicles
)
SELECT DISTINCT vehicle_id, position, entry.id AS tag_id,
       CASE WHEN t.id IS NULL THEN 'unknown'
            WHEN entry.parent_tag_id IS DISTINCT FROM t.parent_tag_id THEN 'moved'
            WHEN entry.name IS DISTINCT FROM t.name THEN 'renamed' END AS problem,
       entry.parent_tag_id AS copy_parent_id, t.parent_tag_id AS listed_parent_id
FROM entries LEFT JOIN fleet_tags t ON t.id = entry.id
WHERE entry.id IS NOT NULL AND problem IS NOT NULL
"""


def tag_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each tag (the transitive closure of the hierarchy)."""
    return hierarchy.get_tag_ancestors(Tables(spark, data_dir).tags)


TAG_ANCESTORS_SQL = """
WITH RECURSIVE walk AS (
    SELECT id AS tag_id, id, name, parent_tag_id, [id] AS seen FROM fleet_tags
    UNION ALL
    SELECT tag_id, t.id, t.name, t.parent_tag_id, list_append(seen, t.id)
    FROM walk JOIN fleet_tags t ON t.id = walk.parent_tag_id WHERE NOT list_contains(seen, t.id)
)
SELECT tag_id, id AS ancestor_id, name AS ancestor_name, (len(seen) - 1)::INT AS depth,
       parent_tag_id IS NULL AS is_root
FROM walk
"""


def assignment_by_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up driver assignment metrics through the hierarchy, using all of each vehicle's tags."""
    tables = Tables(spark, data_dir)
    return hierarchy.subtree_assignment(tables.trips, tables.vehicles, tables.tags)


ASSIGNMENT_BY_SUBTREE_SQL = f"""
WITH under AS (
    SELECT DISTINCT v.id AS vehicle_id, ancestor_id AS tag_id
    FROM (SELECT id, unnest(tags) AS entry FROM fleet_vehicles) v
    JOIN ({TAG_ANCESTORS_SQL}) a ON a.tag_id = entry.id
),
counts AS (SELECT vehicle_id, {sql.ASSIGNED_COUNT} AS assigned, count(*) AS total FROM fleet_trips GROUP BY ALL)
SELECT tag_id, count(*) AS vehicles, coalesce(sum(assigned), 0)::BIGINT AS assigned_trips,
       coalesce(sum(total), 0)::BIGINT AS total_trips, sum(assigned) / sum(total) AS assigned_ratio
FROM under LEFT JOIN counts USING (vehicle_id) GROUP BY tag_id
"""


def tag_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags with misformatted or duplicate group names, missing parents or cycles."""
    return hierarchy.find_tag_problems(Tables(spark, data_dir).tags)


TAG_HIERARCHY_AUDIT_SQL = rf"""
WITH tags AS (SELECT id AS tag_id, name AS tag_name, parent_tag_id FROM fleet_tags),
above AS ({TAG_ANCESTORS_SQL})
SELECT *, 'look_alike' AS problem FROM tags
WHERE tag_name NOT IN {sql.GROUP_NAMES} AND regexp_replace(lower(tag_name), '[^\pL\pN]', '', 'g')
      IN ('ec01', 'ec02', 'ec03', 'ec05', 'ec08', 'ec10')
UNION ALL SELECT *, 'shared_name' FROM tags WHERE tag_name IN {sql.GROUP_NAMES}
    QUALIFY count(*) OVER (PARTITION BY tag_name) > 1
UNION ALL SELECT *, 'unlisted_parent' FROM tags WHERE parent_tag_id NOT IN (SELECT id FROM fleet_tags)
UNION ALL SELECT t.*, 'in_loop' FROM tags t
    JOIN above a ON a.tag_id = t.parent_tag_id AND a.ancestor_id = t.tag_id
"""
