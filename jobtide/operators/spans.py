"""Merge observations into continuous time spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from jobtide.functions.times import DAY_MICROS, micros_between


def merge_spans(
    spans: DataFrame, key_cols: Sequence[str], gap_days: int, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's `started_at`..`ended_at` spans that overlap or are at most `gap_days` apart.

    Pre-aggregate the input to one span per key and run. Each window partition then holds one row
    per run, regardless of how many rows the key originally had.
    """
    window = Window.partitionBy(*key_cols).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_gap",
            micros_between(max_previous_end, "started_at") > gap_days * DAY_MICROS,
        )
        .withColumn("_span", count_if("_gap").over(window))
        .groupBy(*key_cols, "_span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *agg_exprs
        )
        .drop("_span")
    )
