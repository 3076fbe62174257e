"""Running totals over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull


def with_prefix_sums(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    block_id: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression in `values`, computed per `group_by` group.

    `block_id` splits a group into blocks of bounded size and must be non-decreasing in `order_by` order. Rows are
    summed within each block, so the group-wide window processes only one row per block. `df` is read twice.
    """
    blocked_df = df.withColumn("_block", block_id)
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding_window.partitionBy(group_by).orderBy("_block")
    preceding_rows = preceding_window.partitionBy(group_by, "_block").orderBy(*order_by)

    block_sums = blocked_df.groupBy(group_by, "_block").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    block_offsets = block_sums.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_blocks)) for name in values}
    )
    prefix_sums = {
        name: col(name) + zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    return (
        blocked_df.join(block_offsets, [group_by, "_block"])
        .withColumns(prefix_sums)
        .drop("_block")
    )
