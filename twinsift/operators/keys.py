"""Generate sequential keys in a given order without sorting the table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from twinsift.runtime import materialize


def with_row_number(
    df: DataFrame, group_column: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a 1-based row number within each group, ordered by ``order_by``.

    Assumes a small number of groups. Rows are range-partitioned and numbered within each partition.
    Only the counts per partition and group go through a window, and are joined back as offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(group_column, *order_by)
        .sortWithinPartitions(group_column, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = sorted_df.groupBy(group_column, "_part").agg(
        count("*").alias("size"), F.max("_row").alias("last_row")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(group_column).orderBy("_part")
    )
    offsets = partition_stats.select(
        group_column, "_part", (cumulative_count - col("last_row")).alias("_offset")
    )
    return sorted_df.join(broadcast(offsets), [group_column, "_part"]).select(
        *df.columns, expr("_row + _offset").alias(output_column)
    )
