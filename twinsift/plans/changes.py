"""Idempotent, order-independent merge of a change data capture (CDC) feed into a stored table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from twinsift.operators.changes import CHANGE_ORDER, IS_UPSERT_SQL, latest_changes
from twinsift.operators.relational import broadcast_if_small
from twinsift.runtime import materialize
from twinsift.sources.lakehouse import Table

CHANGE_LOG_SUFFIX = "applied_changes"


def merge_changes(table: Table, changes: DataFrame, key: str) -> DataFrame:
    """Apply the latest change for each key, unless it or a newer one was already applied.

    The ``NAME_applied_changes`` table logs applied changes, including deletes, so a late-arriving
    change cannot restore a deleted record. The log is written last: if the job fails between the
    two writes, the same changes are reapplied. Reloading the table starts a new log.

    Returns all keys in ``changes`` for downstream steps. Keys of superseded changes are included
    in case an earlier attempt failed before those steps ran.
    """
    change_log = table.companion(CHANGE_LOG_SUFFIX)
    latest = latest_changes(changes, key).withColumn("is_news", lit(True))
    load_id = table.stamp() or uuid.uuid4().hex
    has_current_log = change_log.stamp() == load_id
    if has_current_log:
        applied = latest_changes(change_log.read(), key).toDF(
            key, "applied_at", "applied_id"
        )
        is_new_sql = f"(({', '.join(CHANGE_ORDER)}) > (applied_at, applied_id)) OR applied_id IS NULL"
        latest = latest.join(applied, key, "left").withColumn(
            "is_news", expr(is_new_sql)
        )
    latest = materialize(latest)
    key_count, new_count = latest.selectExpr("count(*)", "count_if(is_news)").first()
    if new_count:
        new_changes = latest.filter("is_news")
        keys = broadcast_if_small(new_changes.select(key), new_count)
        table.replace_rows(keys, new_changes.filter(IS_UPSERT_SQL), load_id)
        if has_current_log:
            change_log.append(new_changes)
        else:
            change_log.overwrite(new_changes.select(key, *CHANGE_ORDER), load_id)
    return broadcast_if_small(latest.select(key), key_count)


def with_last_change_id(df: DataFrame, table: Table, key: str) -> DataFrame:
    """Add ``last_change_id``: the last change applied to each key in ``table``, or null if none."""
    change_log = table.companion(CHANGE_LOG_SUFFIX)
    if not change_log.exists() or change_log.stamp() != table.stamp():
        return df.withColumn("last_change_id", lit(None).cast("bigint"))
    applied = latest_changes(change_log.read(), key).select(key, "change_id")
    return df.join(applied.toDF(key, "last_change_id"), key, "left")
