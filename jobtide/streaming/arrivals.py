"""Stateful stream deduplication that emits only the first occurrence of a row or key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct, unix_millis


def batch_timestamp() -> Column:
    """Return a timestamp identifying the micro-batch. Spark keeps it constant per batch, even on replay."""
    return unix_millis(current_timestamp())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update output mode.

    A streaming `dropDuplicates` sends all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle.
    """
    return _emit_new_groups(stream, stream.columns)


def first_per_key(
    stream: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Emit `columns` once per key, from the first row by `order_by` in the first batch containing the key.

    Seen keys are held in Spark's state store, so a batch looks up only its own. Requires update output mode.
    """
    first_row = min_by(struct(*columns), struct(*order_by)).alias("_first")
    return _emit_new_groups(stream, [key], first_row).select(key, "_first.*")


def _emit_new_groups(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    is_new = (F.min("_stamp") == F.max("_stamp")).alias("_is_new")
    aggregated_df = (
        stream.withColumn("_stamp", batch_timestamp())
        .groupBy(*keys)
        .agg(is_new, *agg_exprs)
    )
    return aggregated_df.filter("_is_new").drop("_is_new")
