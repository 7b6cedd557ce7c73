"""Jobs that write gold tables using deduplication rules other than ``original``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.duplicate_graph import DuplicateGraph
from twinsift.operators.gold_rules import (
    apply_rule,
    survivors_with_verdicts,
    tally_of_graph,
)
from twinsift.operators.pairs import get_latest_verdicts
from twinsift.operators.records import RECORD_KEY, EntityTables
from twinsift.plans.gold import write_survivors
from twinsift.registry import ADDRESS, DIRECTORY_ENTITIES, LICENSE, PROVIDER, Entity
from twinsift.runtime import materialize
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse

IS_KEPT_SQL = "duplicate_of IS NULL AS is_kept"


def gold_one_row_per_record(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Write one row for each address retained by the ``original`` rule."""
    return _write_gold_by_rule(
        TableFolder(spark, data_dir), catalog, ADDRESS, "distinct"
    )


def gold_strict(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Write only the licences that have no duplicate at all."""
    return _write_gold_by_rule(TableFolder(spark, data_dir), catalog, LICENSE, "strict")


def gold_survivor(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Write gold tables, dropping and logging records that have a duplicate with a lower key."""
    tables = TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    matches = DuplicateGraph.of_tables(tables).duplicates()
    return _publish_gold(
        catalog, tables, matches, IS_KEPT_SQL, "duplicate_of", "search_score"
    )


def greedy_survivors(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Deduplicate so that every removed record matches a survivor directly, not just transitively."""
    tables = TableFolder(spark, data_dir).tables([PROVIDER, ADDRESS])
    matches = DuplicateGraph.of_tables(tables).greedy_survivors()
    return _publish_gold(
        catalog, tables, matches, "survivor_id = record_id AS is_kept", "survivor_id"
    )


def gold_with_review_overrides(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Deduplicate providers by threshold, letting manual reviews confirm or reject pairs."""
    folder = TableFolder(spark, data_dir)
    tables = folder.tables([PROVIDER])
    verdicts = get_latest_verdicts(folder.read("match_reviews"))
    matches = survivors_with_verdicts(DuplicateGraph.of_tables(tables), verdicts)
    columns = (IS_KEPT_SQL, "duplicate_of", "decided_by")
    decisions = _publish_gold(catalog, tables, matches, *columns)
    return decisions.drop("entity_name").withColumnRenamed("record_id", PROVIDER.key)


def _write_gold_by_rule(
    folder: TableFolder, catalog: str | None, entity: Entity, rule: str
) -> DataFrame:
    source_df = folder.read(entity.name)
    match_counts = tally_of_graph(DuplicateGraph.of_tables({entity: source_df}))
    gold_table = Lakehouse.target(folder.spark, catalog).gold(entity.name)
    return gold_table.overwrite(apply_rule(source_df, entity.key, match_counts, rule))


def _publish_gold(
    catalog: str | None, tables: EntityTables, matches: DataFrame, *columns_sql: str
) -> DataFrame:
    decisions = materialize(matches.selectExpr(*RECORD_KEY, *columns_sql))
    write_survivors(Lakehouse.target(matches.sparkSession, catalog), tables, decisions)
    return decisions
