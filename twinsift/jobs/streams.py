"""Jobs that backfill the streaming pipelines by replaying a stored feed.

The feed is replayed in several batches. After each batch, the stream resumes from its checkpoint,
processes the available files and stops, as it would in a scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.candidate_lists import CANDIDATE_COLUMNS
from twinsift.operators.records import RECORD_KEY
from twinsift.plans.bronze import loaded_records
from twinsift.plans.candidates import Search
from twinsift.plans.changes import with_last_change_id
from twinsift.plans.detect import detect
from twinsift.registry import DIRECTORY_ENTITIES, PROVIDER
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse
from twinsift.streaming import arrivals, ingest, monitors
from twinsift.streaming.feeds import replay


def stream_load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream submissions into the bronze tables with exactly-once semantics."""
    lakehouse = Lakehouse.scratch(spark)
    for feed in replay(TableFolder(spark, data_dir).read("landing_rows")):
        ingest.load_bronze(lakehouse, DIRECTORY_ENTITIES, feed)
    return loaded_records(lakehouse, DIRECTORY_ENTITIES).select(
        "arrival_id", *RECORD_KEY, "combined_data"
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into the silver provider table, handling late and duplicate events."""
    folder = TableFolder(spark, data_dir)
    lakehouse = folder.as_bronze([PROVIDER])
    for feed in replay(folder.read("provider_changes")):
        ingest.upsert_silver(lakehouse, PROVIDER, feed)
    silver_df = lakehouse.silver(PROVIDER.name).read()
    silver_df = with_last_change_id(
        silver_df, lakehouse.bronze(PROVIDER.name), PROVIDER.key
    )
    return silver_df.select(PROVIDER.key, "combined_data", "last_change_id")


def stream_candidate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the provider index and duplicate candidates as change files arrive."""
    folder = TableFolder(spark, data_dir)
    lakehouse = folder.as_bronze([PROVIDER])
    search = Search(min_score=PROVIDER.threshold)
    detect(lakehouse, [PROVIDER], search)
    for feed in replay(folder.read("provider_changes")):
        ingest.refresh_candidates(lakehouse, PROVIDER, feed, search)
    return lakehouse.candidates(PROVIDER.name).read().select(*CANDIDATE_COLUMNS)


def stream_deduplicate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming provider as existing, a duplicate of an earlier submission, or new."""
    folder = TableFolder(spark, data_dir)
    lakehouse = folder.as_bronze([PROVIDER])
    for feed in replay(folder.read("landing_rows")):
        arrivals.screen_arrivals(lakehouse, PROVIDER, feed)
    return arrivals.verdicts(lakehouse, PROVIDER)


def stream_repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor for duplicate payloads, which indicate that a load was rerun."""
    lakehouse = Lakehouse.scratch(spark)
    for feed in replay(TableFolder(spark, data_dir).read("landing_rows")):
        monitors.count_submissions(lakehouse, feed)
    return monitors.get_repeated_submissions(lakehouse)


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the daily volume of changes to index and the number of late-arriving changes."""
    lakehouse = Lakehouse.scratch(spark)
    for feed in replay(TableFolder(spark, data_dir).read("provider_changes")):
        monitors.count_changes(lakehouse, feed, PROVIDER.key)
    return monitors.summarize_change_activity(lakehouse).withColumnRenamed(
        "record_count", "provider_count"
    )
