"""Jobs that ingest raw submissions into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.landing import validate_submissions, get_entity_submissions
from twinsift.operators.records import RECORD_KEY
from twinsift.plans import bronze
from twinsift.registry import DIRECTORY_ENTITIES, LICENSE, PARENT_KEY
from twinsift.reports.integrity import schema_drift
from twinsift.runtime import spread
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse


def setup_and_load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and typed tables, then load submissions with keys 1..N in arrival order."""
    lakehouse = Lakehouse.scratch(spark)
    bronze.set_up(lakehouse, DIRECTORY_ENTITIES)
    bronze.load_submissions(
        lakehouse, DIRECTORY_ENTITIES, _read_landing_rows(spark, data_dir)
    )
    loaded_df = bronze.loaded_records(lakehouse, DIRECTORY_ENTITIES, PARENT_KEY)
    return loaded_df.select("arrival_id", *RECORD_KEY, PARENT_KEY, "combined_data")


def append_to_existing_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup and load on populated tables, keeping their rows and continuing their keys."""
    lakehouse = Lakehouse.scratch(spark)
    bronze.load_tables(
        lakehouse, TableFolder(spark, data_dir).tables(DIRECTORY_ENTITIES)
    )
    bronze.set_up(lakehouse, DIRECTORY_ENTITIES)
    bronze.load_submissions(
        lakehouse, DIRECTORY_ENTITIES, _read_landing_rows(spark, data_dir)
    )
    return bronze.loaded_records(lakehouse, DIRECTORY_ENTITIES).select(
        *RECORD_KEY, "arrival_id", "combined_data"
    )


def load_typed_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse license submissions into typed rows, dropping those that fail schema validation."""
    return get_entity_submissions(
        TableFolder(spark, data_dir).read("landing_rows"), LICENSE, "arrival_id"
    )


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid submissions with the rejection reason and the offending columns."""
    validated_df = validate_submissions(
        _read_landing_rows(spark, data_dir), DIRECTORY_ENTITIES
    )
    quarantined_df = bronze.quarantine(
        Lakehouse.scratch(spark), validated_df, load_id=data_dir
    )
    return quarantined_df.select(
        "arrival_id", "entity_name", "source_name", "reason", "bad_columns"
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the submitted fields and each entity's declared columns."""
    return schema_drift(_read_landing_rows(spark, data_dir), DIRECTORY_ENTITIES)


def _read_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(TableFolder(spark, data_dir).read("landing_rows"))
