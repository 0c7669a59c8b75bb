"""Migration of the load history of published scorecards."""

from pyspark.sql import DataFrame

from roadtally.operators.history import repair_cutoffs
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.sinks.parquet import write_table


def migrate_cutoffs(
    loaded_rows: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the `removed` and `repaired` tables under `path`, and return `repaired`.

    The removed rows are written first, so a repaired table never exists without them.
    """
    repaired, removed = repair_cutoffs(loaded_rows, rules)
    write_table(removed, f"{path}/removed")
    return write_table(repaired, f"{path}/repaired")
