"""Classify streaming submissions as existing records, repeats of earlier submissions, or new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

from twinsift.embeddings import WORD_TOKENS
from twinsift.functions.text import build_combined_text
from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.landing import get_entity_submissions
from twinsift.operators.records import build_record_texts
from twinsift.operators.relational import union_all
from twinsift.plans.silver import sync_index
from twinsift.registry import Entity
from twinsift.runtime import materialize
from twinsift.sources.lakehouse import Lakehouse, Table
from twinsift.streaming.feeds import FileFeed


def screen_arrivals(
    lakehouse: Lakehouse, entity: Entity, landing_feed: FileFeed
) -> None:
    """Check submissions for duplicates and write the new ones to ``gold.NAME_new_submissions``.

    Each micro-batch searches only for pairs involving its own rows. A late-arriving row can change
    an earlier ``new`` to ``repeat`` but never the reverse, so the findings table is append-only.
    """
    texts_df = build_record_texts({entity: lakehouse.bronze(entity.name).read()})
    existing_df = sync_index(lakehouse.index(entity.name), texts_df, WORD_TOKENS).rows
    submissions_table = _submissions(lakehouse, entity)

    def screen_batch(batch_df: DataFrame, _: int) -> None:
        entity_df = get_entity_submissions(
            batch_df, entity, "arrival_id", "received_at"
        )
        text_col = build_combined_text(entity_df, entity.compared(entity.column_types))
        incoming_df = materialize(
            entity_df.withColumn("features", WORD_TOKENS.encode(text_col))
        )
        is_first_batch = not submissions_table.exists()
        submissions_table.append(
            incoming_df
            if is_first_batch
            else incoming_df.join(submissions_table.read(), "arrival_id", "left_anti")
        )
        duplicates_df = materialize(
            _find_earlier_duplicates(
                entity, existing_df, submissions_table.read(), incoming_df
            )
        )
        _get_findings_table(lakehouse, entity).append(duplicates_df)
        new_df = submissions_table.read().join(
            _get_findings_table(lakehouse, entity).read(), "arrival_id", "left_anti"
        )
        gold_table = lakehouse.gold(f"{entity.name}_new_submissions")
        if gold_table.exists():
            affected_keys = incoming_df.select("arrival_id").union(
                duplicates_df.select("arrival_id")
            )
            gold_table.replace_rows(
                affected_keys, new_df.join(affected_keys, "arrival_id", "left_semi")
            )
        else:
            gold_table.overwrite(new_df.drop("features"))

    landing_feed.drain(screen_batch)


def verdicts(lakehouse: Lakehouse, entity: Entity) -> DataFrame:
    """Return the ``verdict`` for each submission so far: ``existing``, ``repeat`` or ``new``."""
    findings_by_arrival = (
        _get_findings_table(lakehouse, entity).read().groupBy("arrival_id")
    )
    duplicates_df = findings_by_arrival.agg(bool_or("is_on_file").alias("is_on_file"))
    verdict_expr = "CASE is_on_file WHEN true THEN 'existing' WHEN false THEN 'repeat' ELSE 'new' END"
    joined_df = (
        _submissions(lakehouse, entity).read().join(duplicates_df, "arrival_id", "left")
    )
    return joined_df.selectExpr("arrival_id", f"{verdict_expr} AS verdict")


def _submissions(lakehouse: Lakehouse, entity: Entity) -> Table:
    return lakehouse.silver(f"{entity.name}_submissions")


def _get_findings_table(lakehouse: Lakehouse, entity: Entity) -> Table:
    return lakehouse.analysis(f"{entity.name}_submission_findings")


def _find_earlier_duplicates(
    entity: Entity,
    existing_df: DataFrame,
    submissions_df: DataFrame,
    incoming_df: DataFrame,
) -> DataFrame:
    """Return submissions with an earlier duplicate, among pairs involving ``incoming_df``.

    Existing records sort before all submissions, so if a submission matches any existing record,
    its earliest duplicate is an existing record.
    """

    def to_index_rows(df: DataFrame, received_at_expr: str, key_col: str) -> DataFrame:
        return df.selectExpr(
            f"'{entity.name}' AS entity_name",
            f"struct({received_at_expr} AS received_at, {key_col} AS key) AS record_id",
            "features",
        )

    index_dfs = [
        to_index_rows(existing_df, "timestamp(NULL)", "record_id"),
        to_index_rows(submissions_df, "received_at", "arrival_id"),
    ]
    query_df = to_index_rows(incoming_df, "received_at", "arrival_id")
    graph = DuplicateGraph.of_index(
        union_all(index_dfs), entity.threshold, focus=query_df
    )
    return (
        graph.duplicates()
        .filter("record_id.received_at IS NOT NULL AND duplicate_of IS NOT NULL")
        .selectExpr(
            "record_id.key AS arrival_id",
            "duplicate_of.received_at IS NULL AS is_on_file",
        )
    )
