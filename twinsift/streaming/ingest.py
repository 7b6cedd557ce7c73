"""Streaming jobs that keep the bronze, silver and candidate tables up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twinsift.plans.bronze import load_submissions, set_up
from twinsift.plans.candidates import Search
from twinsift.plans.changes import merge_changes
from twinsift.plans.detect import detect
from twinsift.plans.silver import write_silver
from twinsift.registry import Entity
from twinsift.sources.lakehouse import Lakehouse
from twinsift.streaming.feeds import FileFeed


def load_bronze(
    lakehouse: Lakehouse, entities: Sequence[Entity], landing_feed: FileFeed
) -> None:
    """Append each incoming submission to its bronze table or the quarantine table, exactly once."""
    set_up(lakehouse, entities)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_submissions(
            lakehouse, entities, batch_df, load_id=f"{landing_feed.progress}#{batch_id}"
        )

    landing_feed.drain(load_batch)


def upsert_silver(lakehouse: Lakehouse, entity: Entity, change_feed: FileFeed) -> None:
    """Apply CDC events to bronze and silver, building silver from bronze if it does not exist."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changed_keys = merge_changes(
            lakehouse.bronze(entity.name), batch_df, entity.key
        )
        write_silver(lakehouse, entity, changed=changed_keys)

    change_feed.drain(upsert_batch)
    if not lakehouse.silver(entity.name).exists():
        write_silver(lakehouse, entity)


def refresh_candidates(
    lakehouse: Lakehouse, entity: Entity, change_feed: FileFeed, search: Search
) -> None:
    """Apply CDC events to bronze, then incrementally update the index and duplicate candidates.

    Rows written to bronze outside this stream are picked up by the next ``detect`` run.
    """

    def refresh_batch(batch_df: DataFrame, _: int) -> None:
        changed_keys = merge_changes(
            lakehouse.bronze(entity.name), batch_df, entity.key
        )
        detect(lakehouse, [entity], search, {entity.name: changed_keys})

    change_feed.drain(refresh_batch)
