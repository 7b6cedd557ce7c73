"""Tests for streaming jobs with late or duplicate files and replay of failed micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.directory import ReferenceDataset
from twinsift.plans.changes import with_last_change_id
from twinsift.registry import PROVIDER
from twinsift.sources.folder import TableFolder
from twinsift.streaming import arrivals, ingest, monitors
from twinsift.streaming.feeds import FileFeed, replay


@pytest.fixture
def folder(spark, sample_dir):
    return TableFolder(spark, str(sample_dir))


@pytest.fixture
def data(sample_dir):
    return ReferenceDataset(sample_dir)


class FailingFeed(FileFeed):
    """A feed that fails after a micro-batch finishes writing but before its checkpoint commit."""

    def drain(self, handle, updates=None):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise InterruptedError

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            super().drain(handle_then_fail, updates)


def with_replayed_last_batch(df):
    for delivery_index, feed in enumerate(replay(df, deliveries=2)):
        if delivery_index:
            yield FailingFeed(**vars(feed))
        yield feed


def test_arrival_screening_is_idempotent_on_batch_replay(folder, data):
    house = folder.as_bronze([PROVIDER])
    for feed in with_replayed_last_batch(folder.read("landing_rows")):
        arrivals.screen_arrivals(house, PROVIDER, feed)
    expected_verdicts = list(expected.stream_deduplicate_arrivals(data))
    assert_same_rows(arrivals.verdicts(house, PROVIDER).collect(), expected_verdicts)
    new_submissions_df = (
        house.gold("provider_new_submissions").read().selectExpr("arrival_id", "'new'")
    )
    assert_same_rows(
        new_submissions_df.collect(),
        [row for row in expected_verdicts if row[1] == "new"],
    )


def test_replayed_batch_is_counted_once(house, folder, data):
    for feed in with_replayed_last_batch(folder.read("landing_rows")):
        monitors.count_submissions(house, feed)
    repeated_submissions = monitors.get_repeated_submissions(house).collect()
    assert_same_rows(repeated_submissions, expected.stream_repeated_submissions(data))


def test_handles_out_of_order_and_duplicate_changes(spark, folder, data, tmp_path):
    house = folder.as_bronze([PROVIDER])
    changes_df = folder.read("provider_changes")
    older_df, newer_df = (
        changes_df.filter(f"committed_at {op} '2026-02-01'") for op in ("<", ">=")
    )

    def create_feed(job_name):
        checkpoint_dir = str(tmp_path / job_name)
        return FileFeed(
            spark,
            str(tmp_path / "files"),
            changes_df.schema,
            checkpoint_dir,
            files_per_batch=1,
        )

    for deliveries in ([newer_df], [older_df, older_df]):
        for rows in deliveries:
            rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "files"))
        ingest.upsert_silver(house, PROVIDER, create_feed("silver"))
        monitors.count_changes(house, create_feed("activity"), PROVIDER.key)
        silver_df = house.silver(PROVIDER.name).read()
        silver_df = with_last_change_id(
            silver_df, house.bronze(PROVIDER.name), PROVIDER.key
        )
        rows = silver_df.select(
            PROVIDER.key, "combined_data", "last_change_id"
        ).collect()
    assert_same_rows(rows, expected.stream_silver_upsert(data))
    activity = monitors.summarize_change_activity(house).collect()
    assert_same_rows(activity, expected.stream_change_activity(data))
