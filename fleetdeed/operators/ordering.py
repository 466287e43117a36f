"""Skew-tolerant row numbers and running aggregates.

A plain window sorts each group in one task, which fails when one list, dealer or machine accounts
for a third of the data. Here rows are range-partitioned into evenly sized blocks, windows run
within each block, and only one subtotal per group and block is exchanged between blocks.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from fleetdeed.sources.scratch import materialize

Order = Sequence[Column | str]
RunningAggregate = tuple[Callable[[str], Column], Column]


def running(
    rows: DataFrame, by: Sequence[str], order: Order, **totals: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the current row and all preceding rows in its group.

    Args:
        by: The grouping columns.
        order: The sort order, which must have no ties within a group.
        totals: New columns, as `name=(aggregate, value)`. The aggregate must be able to merge its
            own partial results, as `F.sum`, `F.min` and `F.max` can.
    """
    values = {name: value for name, (_, value) in totals.items()}
    aggregates = {name: aggregate(name) for name, (aggregate, _) in totals.items()}
    # Range boundaries are sampled, so materialize to give both consumers the same blocks.
    blocks = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_block", spark_partition_id())
    ).withColumns(values)

    block_window = Window.partitionBy(*by).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = (
        blocks.groupBy(*by, "_block")
        .agg(*(total.alias(name) for name, total in aggregates.items()))
        .withColumns(
            {name: total.over(preceding_blocks) for name, total in aggregates.items()}
        )
        .withColumn("_carried", F.row_number().over(block_window) > 1)
        .where("_carried")
    )
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Each block was written as one file and gets one task; hash partitioning would cause skew.
    return (
        blocks.unionByName(block_offsets, allowMissingColumns=True)
        .repartitionById(max(1, len(blocks.inputFiles())), "_block")
        .withColumns(
            {name: total.over(running_window) for name, total in aggregates.items()}
        )
        .where(isnull("_carried"))
        .drop("_block", "_carried")
    )


def number_rows(
    rows: DataFrame, by: Sequence[str], order: Order, name: str = "position"
) -> DataFrame:
    """Add a consecutive bigint row number within each group, starting at 1."""
    return running(rows, by, order, **{name: (F.sum, lit(1))})


def first_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the first row per key. Without an order, rows sharing a key must be exact duplicates.

    Spark keeps one row per key in each task before the shuffle, so heavy duplication causes no
    skew. This is faster on wide rows than `dropDuplicates`, and unlike `distinct` it allows
    column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*(order or key)))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def with_sequence_id(rows: DataFrame, order: Order, name: str = "seq") -> DataFrame:
    """Add a unique bigint id that increases, with gaps, along `order`, which must have no ties.

    The ids depend on sampled range boundaries, so materialize the result before reusing it.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn(name, monotonically_increasing_id())


def split_into_ranges(
    rows: DataFrame, id_column: str, num_ranges: int
) -> list[DataFrame]:
    """Split rows into `num_ranges` consecutive ranges of a numeric id, of roughly equal size."""
    quantiles = [i / num_ranges for i in range(num_ranges)]
    boundaries = (
        rows.agg(percentile_approx(id_column, quantiles)).first()[0] or [0] * num_ranges
    )
    ranges = []
    for low, high in pairwise([None, *boundaries[1:], None]):
        part = rows if low is None else rows.where(col(id_column) > low)
        ranges.append(part if high is None else part.where(col(id_column) <= high))
    return ranges
