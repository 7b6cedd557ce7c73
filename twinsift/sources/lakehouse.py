"""Bronze, silver, analysis and gold layers, stored as regular Spark catalog tables."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriterV2, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from twinsift.functions.text import quoted
from twinsift.runtime import estimate_scan_bytes, make_unique_path, materialize

LAYERS = ("bronze", "silver", "analysis", "gold")
# Table properties are hex-encoded because Spark redacts values containing words like "token".
PROPERTIES = STAMP_PROPERTY, PARTS_PROPERTY = "twinsift.stamp.hex", "twinsift.parts.hex"
EXTERNAL_TABLE_COMMENT = "Registered in place; its files are never written."
# Table formats that can replace a table in a single transaction.
TRANSACTIONAL_FORMATS = ("delta", "iceberg")

# Target partition size for tables that receive upserts, which are hash-partitioned by key.
PART_BYTES = 256 << 20
PARTITION_COLUMN = "key_part"
REPARTITION_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class _HashPartitioning:
    """Hash partitioning of a table into ``count`` partitions on the ``key`` column."""

    count: int
    key: str

    def __str__(self) -> str:
        return f"{self.count} by {self.key}"

    @classmethod
    def parse(cls, text: str | None) -> _HashPartitioning | None:
        count, _, key = (text or "").partition(" by ")
        return cls(int(count), key) if text else None

    def added_to(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PARTITION_COLUMN, self._number())

    def holding(self, rows: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in rows.select(self._number()).distinct().collect()
        }

    def _number(self) -> Column:
        return pmod(xxhash64(quoted(self.key)), self.count).cast("int")


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table that may not exist yet."""

    spark: SparkSession
    name: str

    @property
    def _successor(self) -> Table:
        return Table(self.spark, f"{self.name}__next")

    def exists(self) -> bool:
        """Return whether the table exists, completing any overwrite interrupted at its final rename."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if not self.spark.catalog.tableExists(self._successor.name):
            return False
        self._promote_successor()
        return True

    def read(self) -> DataFrame:
        """Refresh and read the table, so writes from other sessions (e.g. streams) are visible."""
        if self.exists():
            self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        is_partitioned = (
            PARTITION_COLUMN in df.columns and PARTS_PROPERTY in self._properties()
        )
        return df.drop(PARTITION_COLUMN) if is_partitioned else df

    def companion(self, suffix: str) -> Table:
        """Return the table in the same namespace named ``<name>_<suffix>``."""
        return Table(self.spark, f"{self.name}_{suffix}")

    def create(self, ddl: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING {self._format}"
            )

    def attach(self, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table without copying them."""
        self.spark.catalog.createTable(
            self.name, path, "parquet", schema, EXTERNAL_TABLE_COMMENT
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name. An attached table is rewritten as a managed copy."""
        if not self.exists():
            self.overwrite(rows)
        elif (
            self.spark.catalog.getTable(self.name).description == EXTERNAL_TABLE_COMMENT
        ):
            self.overwrite(self.read().unionByName(rows))
        else:
            rows = rows.select(self.read().columns)
            parts = _HashPartitioning.parse(self._properties().get(PARTS_PROPERTY))
            (parts.added_to(rows) if parts else rows).write.insertInto(self.name)

    def overwrite(self, rows: DataFrame, stamp: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return its contents.

        The new rows are staged and then swapped in, so a failed write leaves the existing data
        intact. ``stamp`` is stored in the same step.
        """
        return self._overwrite(rows, stamp, parts=None)

    def replace_rows(
        self, keys: DataFrame, rows: DataFrame, stamp: str | None = None
    ) -> DataFrame:
        """Delete the rows matching ``keys``, insert ``rows`` and return the table's contents.

        ``keys`` holds a single table column and must include every key in ``rows``. Only affected
        partitions are rewritten, unless the table is not yet partitioned on that key or has
        outgrown its partition count, which forces a full rewrite. Safe to retry after a failure.
        """
        properties, target_df, (key,) = self._properties(), self.read(), keys.columns
        keys = keys.to(target_df[[key]].schema.toNullable())
        rows = rows.to(target_df.schema.toNullable())
        parts = _HashPartitioning.parse(properties.get(PARTS_PROPERTY))
        table_df = self.spark.table(self.name)
        # Spark only lists the partitions' files when the query has a partition filter.
        size_bytes = estimate_scan_bytes(
            table_df.filter(f"{PARTITION_COLUMN} >= 0") if parts else table_df
        )
        num_partitions = math.ceil(size_bytes / PART_BYTES)
        if (
            not parts
            or parts.key != key
            or num_partitions > REPARTITION_GROWTH_FACTOR * parts.count
        ):
            rows = (
                target_df.join(keys, key, "left_anti")
                .select(target_df.columns)
                .union(rows)
            )
            return self._overwrite(
                rows,
                stamp,
                _HashPartitioning(num_partitions, key) if num_partitions > 1 else None,
            )
        stamp_changed = stamp is not None and stamp != properties.get(STAMP_PROPERTY)
        if stamp_changed:
            self._set_stamp(f"{stamp} unfinished")
        self._rewrite_parts(parts, keys, rows)
        if stamp_changed:
            self._set_stamp(stamp)
        return self.read()

    def stamp(self) -> str | None:
        """Return the version stamp of the last write, or None if the table or stamp is missing."""
        return self._properties().get(STAMP_PROPERTY)

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        for name in (self._successor.name, self.name):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    @property
    def _format(self) -> str:
        return self.spark.conf.get("spark.sql.sources.default")

    def _properties(self) -> dict[str, str]:
        if not self.exists():
            return {}
        property_rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {
            name: bytes.fromhex(value).decode()
            for name, value in property_rows
            if name in PROPERTIES
        }

    def _set_stamp(self, stamp: str) -> None:
        assignment = f"'{STAMP_PROPERTY}' = '{stamp.encode().hex()}'"
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({assignment})")

    def _overwrite(
        self, rows: DataFrame, stamp: str | None, parts: _HashPartitioning | None
    ) -> DataFrame:
        if self._format in TRANSACTIONAL_FORMATS:
            self._writer(rows, stamp, parts).createOrReplace()
        elif self.exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._successor.name}")
            self._successor._write(rows, stamp, parts)
            self.spark.sql(f"DROP TABLE {self.name}")
            self._promote_successor()
        else:
            self._write(rows, stamp, parts)
        return self.read()

    def _write(
        self, rows: DataFrame, stamp: str | None, parts: _HashPartitioning | None
    ) -> None:
        # Use a unique name so files left by a failed write cannot block a retry.
        staging_table = self.companion(uuid.uuid4().hex[:8])
        staging_table._writer(rows, stamp, parts).create()
        self._take_over(staging_table.name)

    def _writer(
        self, rows: DataFrame, stamp: str | None, parts: _HashPartitioning | None
    ) -> DataFrameWriterV2:
        if parts:
            rows = parts.added_to(rows).hint("rebalance", PARTITION_COLUMN)
        writer = rows.writeTo(self.name).using(self._format)
        if parts:
            writer = writer.partitionedBy(PARTITION_COLUMN).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer = writer.tableProperty(PARTS_PROPERTY, str(parts).encode().hex())
        return (
            writer.tableProperty(STAMP_PROPERTY, stamp.encode().hex())
            if stamp
            else writer
        )

    def _rewrite_parts(
        self, parts: _HashPartitioning, keys: DataFrame, rows: DataFrame
    ) -> None:
        affected_partitions = parts.holding(keys)
        target_df = self.spark.table(self.name).filter(
            col(PARTITION_COLUMN).isin(affected_partitions)
        )
        unchanged_df = target_df.join(keys, parts.key, "left_anti").select(
            target_df.columns
        )
        merged_df = materialize(
            unchanged_df.union(parts.added_to(rows)).hint("rebalance", PARTITION_COLUMN)
        )
        if self._format in TRANSACTIONAL_FORMATS:
            merged_df.writeTo(self.name).overwrite(
                col(PARTITION_COLUMN).isin(affected_partitions)
            )
            return
        merged_df.write.insertInto(self.name, overwrite=True)
        for empty_partition in affected_partitions - parts.holding(merged_df):
            partition_spec = f"PARTITION ({PARTITION_COLUMN} = {empty_partition})"
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")

    def _promote_successor(self) -> None:
        self._take_over(self._successor.name)

    def _take_over(self, source_name: str) -> None:
        name_within_catalog = ".".join(self.name.split(".")[-2:])
        self.spark.sql(f"ALTER TABLE {source_name} RENAME TO {name_within_catalog}")
        if PARTS_PROPERTY in self._properties():
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")


@dataclass(frozen=True)
class Lakehouse:
    """The four layers of a target catalog.

    If the session has a Spark catalog named ``catalog``, the layers are its schemas
    (``catalog.bronze``). Otherwise they are databases in the session catalog
    (``catalog_bronze``). ``outside`` maps bronze table names to the fully qualified names of
    source tables that are read in place instead.
    """

    spark: SparkSession
    catalog: str
    outside: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*", self.catalog or "", re.ASCII):
            raise ValueError(
                "A target catalog name of letters, digits and underscores is needed."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty scratch lakehouse in the cluster's shared directory."""
        lakehouse = cls(spark, f"twinsift_{uuid.uuid4().hex[:12]}")
        lakehouse.create_layers(make_unique_path(spark, "lakehouse"))
        return lakehouse

    @classmethod
    def target(cls, spark: SparkSession, catalog: str | None) -> Lakehouse:
        """Return the lakehouse for ``catalog`` with its layers created, or a scratch one if None."""
        if catalog is None:
            return cls.scratch(spark)
        lakehouse = cls(spark, catalog)
        lakehouse.create_layers()
        return lakehouse

    def reading(self, *qualified_names: str) -> Lakehouse:
        """Return a copy of this lakehouse that uses each ``catalog.schema.table`` as a bronze
        table, keyed by its unqualified name."""
        for name in qualified_names:
            if not re.fullmatch(r"\w+(\.\w+){2}", name, re.ASCII):
                raise ValueError(
                    f"A full table name reads catalog.schema.table: {name!r}"
                )
        source_tables = {name.rpartition(".")[2]: name for name in qualified_names}
        return replace(self, outside={**self.outside, **source_tables})

    def namespace(self, layer: str) -> str:
        """Return the qualified namespace of a layer."""
        catalog_plugin = self.spark.conf.get(f"spark.sql.catalog.{self.catalog}", None)
        separator = "." if catalog_plugin or self.catalog == "spark_catalog" else "_"
        return f"{self.catalog}{separator}{layer}"

    def create_layers(self, location: str | None = None) -> None:
        """Create any missing layers under ``location`` or in the catalog's default warehouse."""
        for layer in LAYERS:
            self.create_schema(layer, location)

    def create_schema(self, name: str, location: str | None = None) -> None:
        """Create a schema in the target catalog if it does not exist."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(name)}"
        if location:
            escaped_path = re.sub(
                r"['\\]", r"\\\g<0>", f"{location.rstrip('/')}/{name}"
            )
            statement += f" LOCATION '{escaped_path}'"
        self.spark.sql(statement)

    def table(self, layer: str, name: str) -> Table:
        """Return the table ``name`` in the given layer."""
        return Table(self.spark, f"{self.namespace(layer)}.{name}")

    def bronze(self, name: str) -> Table:
        """Return a bronze table, which holds raw ingested records."""
        if name in self.outside:
            return Table(self.spark, self.outside[name])
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return a silver table, which holds records prepared for matching."""
        return self.table("silver", name)

    def analysis(self, name: str) -> Table:
        """Return an analysis table, which holds a report or a saved model."""
        return self.table("analysis", name)

    def gold(self, name: str) -> Table:
        """Return a gold table, which holds deduplicated records."""
        return self.table("gold", name)

    def index(self, name: str) -> Table:
        """Return the search index table for the entity ``name``."""
        return self.silver(f"{name}_index")

    def candidates(self, name: str) -> Table:
        """Return the entity's duplicate candidates table, in the same schema as its bronze table."""
        return self.bronze(name).companion("duplicate_candidates")
