"""Distributed running totals, ranks and exact quantiles.

Both a window over a group and the built-in exact `percentile` process the whole group in one task.
These operators range-partition the rows instead. Each partition is summed independently, and only
the totals of the few groups that span partition boundaries are exchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from jobtide.workspace import materialize


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add `before`, the sum of `weight` over preceding rows in the group, and `total`, the group's sum.

    `order_cols` must be unique within a group. If `group_cols` is empty, all rows form one group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumns(
        {"_group": struct(*group_cols) if group_cols else lit(0), "_weight": weight}
    )

    group_window = Window.partitionBy("_group")
    # At most one group spans each boundary, so this averages fewer than two rows per partition.
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_slice",
            _preceding_weight(group_window.orderBy("_slice")).alias("_carried"),
            F.sum("_weight").over(group_window).alias("_total"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter("_slices > 1")
    )
    partition_window = Window.partitionBy("_group", "_slice")
    offset = coalesce("_carried", lit(0))
    return partitioned_df.join(
        broadcast(offsets_df), ["_group", "_slice"], "left"
    ).select(
        *df.columns,
        (offset + _preceding_weight(partition_window.orderBy(*order_cols))).alias(
            "before"
        ),
        coalesce("_total", F.sum("_weight").over(partition_window)).alias("total"),
    )


def _preceding_weight(window: Window) -> Column:
    running_total = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_total - col("_weight")


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and distinct `value`, as input for `quantile`.

    `copies` counts rows with that value, `before` rows with a smaller value, and `total` rows with
    any non-null value. Rows with a null `value` are kept but not ranked.
    """
    value_counts = df.groupBy(*group_cols, value.alias("value")).agg(
        count("*").alias("copies")
    )
    weight = when(col("value").isNotNull(), col("copies")).otherwise(0)
    return with_running_total(value_counts, group_cols, ["value"], weight)


def quantile(p: float) -> Column:
    """Aggregate a group's `compute_value_ranks` rows into the exact quantile, interpolated at p * (n - 1)."""
    position = (col("total") - 1) * p
    low = F.max(when(col("before") <= floor(position), col("value")))
    high = F.max(when(col("before") <= ceil(position), col("value")))
    return low + (high - low) * (F.max(position) % 1)
