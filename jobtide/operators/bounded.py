"""Size guards for collecting or broadcasting DataFrames that may be arbitrarily large."""

from collections.abc import Callable, Sequence, Sized

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.workspace import materialize

BROADCAST_ROWS = 200_000
# Maximum Bloom filter size in 64-bit words. The false positive rate stays low up to about four keys per word.
FILTER_WORDS = 2_000_000


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a settings or summary table to the driver. Raise rather than truncate if it exceeds `limit` rows."""
    return _enforce_row_limit(frame.limit(limit + 1).collect(), limit, description)


def collect_arrow_bounded(frame: DataFrame, limit: int, description: str) -> pa.Table:
    """Like `collect_bounded`, but return an Arrow table to avoid the memory overhead of Python rows."""
    return _enforce_row_limit(frame.limit(limit + 1).toArrow(), limit, description)


def _enforce_row_limit[T: Sized](rows: T, limit: int, description: str) -> T:
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def broadcast_if_small(frame: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is small; otherwise leave it to a shuffle join."""
    frame = materialize(frame)
    return broadcast(frame) if frame.count() <= (max_rows or BROADCAST_ROWS) else frame


def make_broadcaster(size: int) -> Callable[[DataFrame], DataFrame]:
    """Return a broadcast function for DataFrames of at most `size` rows. It skips the count if `size` is small."""
    return broadcast if size <= BROADCAST_ROWS else broadcast_if_small


def filter_by_keys(
    table: DataFrame, batch: DataFrame, key: str = "posting_id", size: int | None = None
) -> DataFrame:
    """Return the rows of a large `table` whose `key` is in `batch`. `size` is the batch's row count, if known.

    The keys of a small batch are broadcast. For a larger batch, a bounded-size Bloom filter prefilters
    the table so that few non-matching rows are shuffled. `batch` is read several times, so it should be
    stored or materialized.
    """
    keys = batch.select(key).distinct()
    size = batch.count() if size is None else size
    if size <= BROADCAST_ROWS:
        return table.join(broadcast(keys), key, "left_semi")
    bloom, might_contain = _build_bloom_filter(
        batch, key, min(size // 4 + 1, FILTER_WORDS)
    )
    return table.join(bloom, might_contain, "left_semi").join(keys, key, "left_semi")


def split_by_keys(
    table: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows whose `key` is definitely not in `keys` and possible matches. Null counts as a key.

    Each part is a scan with a bounded-size Bloom filter, so exact processing of a few keys only has to
    shuffle the second part. Exceeding the filter's capacity just adds false positives to that part.
    """
    bloom, might_contain = _build_bloom_filter(keys, key, FILTER_WORDS)
    return table.join(bloom, might_contain, "left_anti"), table.join(
        bloom, might_contain, "left_semi"
    )


def _build_bloom_filter(
    keys: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, Column]:
    """Return the filter's non-zero words with a broadcast hint, and the join condition that tests membership."""
    word_index = expr(f"pmod(xxhash64({key}) >> 24, {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    return broadcast(bloom), (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which, unlike a plain list, can be read without a Python worker."""
    fields = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], to_arrow_schema(fields)
    )
    return spark.createDataFrame(table, fields)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_local_df(spark, [], schema)
