"""Read a landing directory as a checkpointed file stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from twinsift.runtime import get_total_cores, make_unique_path

REPLAY_DELIVERIES = 3


@dataclass(frozen=True)
class FileFeed:
    """A file source at ``path`` with an explicit ``schema``, for one job checkpointed at ``progress``."""

    spark: SparkSession
    path: str
    schema: StructType | str
    progress: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def stream(self) -> DataFrame:
        """Return the feed as a streaming DataFrame."""
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.path)

    def stateful_stream(self) -> DataFrame:
        """Return the stream in a separate session with ``state_partitions`` state store partitions.

        Every micro-batch commits every state store, and the partition count is fixed on the first
        run, so it should not inherit the batch jobs' shuffle partitions. Defaults to one per core.
        """
        session = self.spark.newSession()
        for conf_key, value in self.spark.conf.getAll.items():
            if session.conf.get(conf_key, None) != value:
                session.conf.set(conf_key, value)
        session.conf.set(
            "spark.sql.shuffle.partitions",
            self.state_partitions or get_total_cores(session),
        )
        return replace(self, spark=session).stream()

    def drain(
        self,
        process_batch: Callable[[DataFrame, int], None],
        aggregated_df: DataFrame | None = None,
    ) -> None:
        """Process all available files, passing each micro-batch and its ID to ``process_batch``.

        If ``aggregated_df``, an aggregation over ``stateful_stream()``, is given, the query runs in
        update mode and each micro-batch contains only its changed rows.
        """
        stream_df, output_mode = (
            (self.stream(), "append")
            if aggregated_df is None
            else (aggregated_df, "update")
        )
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.progress)
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
            .start()
        )
        query.awaitTermination()


def replay(
    source_df: DataFrame, deliveries: int = REPLAY_DELIVERIES
) -> Iterator[FileFeed]:
    """Backfill a stored feed by writing it as files in several deliveries, yielding the feed after each.

    Every row is written exactly once, unchanged. Rows are hash-partitioned on the first column,
    so deliveries are evenly sized and not in chronological order.
    """
    spark = source_df.sparkSession
    base_path = make_unique_path(spark, "feed")
    feed = FileFeed(
        spark, f"{base_path}/files", source_df.schema, f"{base_path}/progress"
    )
    delivery_col = pmod(xxhash64(source_df.columns[0]), lit(deliveries))
    for delivery_id in range(deliveries):
        source_df.filter(delivery_col == delivery_id).write.mode("append").parquet(
            feed.path
        )
        yield feed
