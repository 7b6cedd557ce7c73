"""Apply a change data capture (CDC) feed of inserts, updates and deletes, and diff two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from twinsift.operators.relational import top_n_per_group

CHANGE_ORDER = ("committed_at", "change_id")
IS_UPSERT_SQL = "change_type IS DISTINCT FROM 'delete'"


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, regardless of duplicate deliveries or row order."""
    return top_n_per_group(changes, [key], [desc(name) for name in CHANGE_ORDER])


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge newer changes into ``table``: deletes remove rows, and all other changes are upserts."""
    latest = latest_changes(changes, key)
    unchanged = table.join(latest, key, "left_anti").select(*table.columns)
    return unchanged.unionByName(latest.filter(IS_UPSERT_SQL).select(*table.columns))


def diff_texts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``change_kind``, ``old_text`` and ``new_text`` for each record in either snapshot."""
    before = old.selectExpr("entity_name", "record_id", "combined_data AS old_text")
    after = new.selectExpr("entity_name", "record_id", "combined_data AS new_text")
    kind_sql = """CASE WHEN old_text IS NULL THEN 'insert' WHEN new_text IS NULL THEN 'delete'
                   WHEN old_text != new_text THEN 'update' ELSE 'same' END"""
    return before.join(after, ["entity_name", "record_id"], "full").selectExpr(
        "entity_name", "record_id", f"{kind_sql} AS change_kind", "old_text", "new_text"
    )
