"""Stateful streaming aggregations for monitoring the input feeds.

There is no watermark because rows must be counted however late they arrive. For large feeds, use
the RocksDB state store, as ``twinsift.session`` does. Each micro-batch appends its updated totals
to a table. Totals never decrease, so a key's maximum is its latest value and replays are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros

from twinsift.functions.text import fingerprint
from twinsift.functions.values import MICROSECONDS_PER_DAY, to_utc_date
from twinsift.sources.lakehouse import Lakehouse
from twinsift.streaming.feeds import FileFeed

SUBMISSION_TOTALS = "submission_totals"
CHANGE_TOTALS = "change_totals"
SUBMISSION_KEY = ("entity_name", "payload_digest")
CHANGE_ACTIVITY_KEY = ("commit_date", "change_type")


def count_submissions(lakehouse: Lakehouse, landing_feed: FileFeed) -> None:
    """Count submissions per source and payload. State stores payload digests, not full payloads."""
    arrival_order = struct("received_at", "arrival_id")
    totals_df = (
        landing_feed.stateful_stream()
        .dropna(subset=["entity_name", "payload"])
        .withColumn("payload_digest", fingerprint("payload"))
        .groupBy(*SUBMISSION_KEY, "source_name")
        .agg(
            F.min(arrival_order).alias("earliest"),
            F.max(arrival_order).alias("latest"),
            count("*").alias("sent"),
        )
    )
    landing_feed.drain(
        lambda batch_df, _: lakehouse.analysis(SUBMISSION_TOTALS).append(batch_df),
        totals_df,
    )


def get_repeated_submissions(lakehouse: Lakehouse) -> DataFrame:
    """Return the payloads submitted more than once, with their first and last arrival IDs."""
    arrival_aggs = (
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
    totals_df = lakehouse.analysis(SUBMISSION_TOTALS).read()
    per_source_df = totals_df.groupBy(*SUBMISSION_KEY, "source_name").agg(
        *arrival_aggs, F.max("sent").alias("sent")
    )
    per_payload_df = per_source_df.groupBy(*SUBMISSION_KEY).agg(
        *arrival_aggs,
        F.sum("sent").alias("submissions"),
        count("source_name").alias("source_count"),
    )
    return per_payload_df.filter("submissions > 1").selectExpr(
        "earliest.arrival_id AS first_arrival_id",
        "entity_name",
        "latest.arrival_id AS last_arrival_id",
        "submissions",
        "source_count",
    )


def count_changes(lakehouse: Lakehouse, change_feed: FileFeed, key: str) -> None:
    """Count each record's changes by commit date and change type, deduplicating on ``change_id``."""
    publish_lag_micros = unix_micros("published_at") - unix_micros("committed_at")
    totals_df = (
        change_feed.stateful_stream()
        .select(
            "change_id",
            to_utc_date("committed_at").alias("commit_date"),
            "change_type",
            col(key).alias("record_id"),
            (publish_lag_micros > MICROSECONDS_PER_DAY).alias("is_late"),
        )
        .dropDuplicates(["change_id"])
        .groupBy(*CHANGE_ACTIVITY_KEY, "record_id")
        .agg(count("*").alias("changes"), count_if("is_late").alias("late"))
    )
    change_feed.drain(
        lambda batch_df, _: lakehouse.analysis(CHANGE_TOTALS).append(batch_df),
        totals_df,
    )


def summarize_change_activity(lakehouse: Lakehouse) -> DataFrame:
    """Return counts of changes, affected records and late changes by commit date and change type."""
    totals_df = lakehouse.analysis(CHANGE_TOTALS).read()
    per_record_df = totals_df.groupBy(*CHANGE_ACTIVITY_KEY, "record_id").agg(
        F.max("changes").alias("changes"), F.max("late").alias("late")
    )
    return per_record_df.groupBy(*CHANGE_ACTIVITY_KEY).agg(
        F.sum("changes").alias("change_count"),
        count("*").alias("record_count"),
        F.sum("late").alias("late_changes"),
    )
