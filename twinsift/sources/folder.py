"""Read tables from a directory where each is a ``NAME.parquet`` file or subdirectory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from twinsift.registry import Entity
from twinsift.sources.lakehouse import Lakehouse
from twinsift.sources.schemas import ENTITY_SCHEMAS, FEED_SCHEMAS


@dataclass(frozen=True)
class TableFolder:
    """Read-only access to the tables under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path for ``table_name``."""
        return f"{str(self.root).rstrip('/')}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, falling back to the schema stored in its files."""
        schema = ENTITY_SCHEMAS.get(table_name) or FEED_SCHEMAS.get(table_name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table_name))

    def tables(self, entities: Iterable[Entity]) -> dict[Entity, DataFrame]:
        """Read the table for each entity."""
        return {entity: self.read(entity.name) for entity in entities}

    def available(self, entities: Iterable[Entity]) -> dict[Entity, DataFrame]:
        """Read the table for each entity, skipping any whose path does not exist."""
        available_tables = {}
        for entity in entities:
            try:
                available_tables[entity] = self.read(entity.name)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return available_tables

    def as_bronze(self, entities: Iterable[Entity]) -> Lakehouse:
        """Create a scratch lakehouse with the available files registered in place as bronze tables."""
        lakehouse = Lakehouse.scratch(self.spark)
        for entity, table in self.available(entities).items():
            lakehouse.bronze(entity.name).attach(self.path(entity.name), table.schema)
        return lakehouse
