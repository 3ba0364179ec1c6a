"""Mitigate data skew when a single key or file holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from jobtide.functions.windows import global_window
from jobtide.session import get_shuffle_partitions

MAX_HOT_KEYS = 2_000
# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
SALTS_PER_TASK = 8


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its partitions would use at most half of them.

    Large tables have enough input splits and are returned unchanged. This lets expensive text
    processing run before any shuffle, so only its small output has to be shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() <= num_cores // 2
        else scan_df
    )


def join_skewed(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that spreads the hot keys of `fact_df` across all tasks.

    With P shuffle partitions, only the P most frequent keys can exceed the average partition size.
    These keys share a fixed number of salts in proportion to their row counts. Their rows are
    salted by hashing `salt_cols`, and only their `lookup_df` rows are replicated, once per salt.
    Rows with a null key never match and are also salted.

    `fact_df` is read twice, once for its keys alone, so materialize it if it is expensive to compute.
    """
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    total_salts = SALTS_PER_TASK * num_partitions
    row_fraction = col("_rows") / F.sum("_rows").over(global_window())
    hot_keys_df = broadcast(
        fact_df.groupBy(*join_keys)
        .agg(count("*").alias("_rows"))
        .orderBy(desc("_rows"), *join_keys)
        .limit(min(num_partitions, MAX_HOT_KEYS))
        .select(*join_keys, ceil(row_fraction * total_salts).alias("_salts"))
    )
    has_null_key = array_contains(array(*[isnull(key) for key in join_keys]), True)
    salts_per_key = coalesce("_salts", lit(1))
    salt = pmod(
        xxhash64(*salt_cols), when(has_null_key, total_salts).otherwise(salts_per_key)
    )
    salted_df = (
        fact_df.join(hot_keys_df, list(join_keys), "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, list(join_keys), "left")
        .withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1)))
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
