"""Approximate reports built on mergeable sketches, each with a documented error bound."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from jobtide.operators.records import get_valid_results, valid_results
from jobtide.reports.salaries import salary_bounds
from jobtide.sources.keyed_table import KeyedTable
from jobtide.sources.table_set import Table, TableSet

PERCENTS = (10, 25, 50, 75, 90)


def approx_salary_quantiles(
    postings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate five quantiles per city and salary bound, with a relative rank error of at most `rank_error`."""
    salaries = salary_bounds(postings, ["city_query"]).filter(isnotnull("salary"))
    estimates = percentile_approx(
        "salary", [pct / 100 for pct in PERCENTS], math.ceil(1 / rank_error)
    )
    return (
        salaries.groupBy("city_query", "bound")
        .agg(count("*").alias("n"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(PERCENTS)))
        .select("city_query", "bound", "n", inline(arrays_zip("pct", "estimate")))
        .select("city_query", "bound", "pct", "n", "estimate")
    )


def approx_top_companies(results: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every company with at least `min_share` of the feed's results, using a frequent-items sketch.

    The estimation error is below `min_share` / 4 of the `total`, so no company with a share
    below `min_share` / 2 is reported.
    """
    tolerance = min_share / 4
    with_company = valid_results(results, ["company"]).filter(isnotnull("company"))
    observations = with_company.select("result_id", "company").distinct()
    # The sketch's error is below 3.5 / (items tracked) of the total.
    top_k = expr(
        f"approx_top_k(company, {math.ceil(2 / min_share)}, {math.ceil(8 / tolerance)})"
    )
    return (
        observations.select(top_k.alias("top"), count("*").alias("total"))
        .select(inline("top").alias("company", "estimate"), "total")
        .filter(col("estimate") >= (min_share - tolerance) * col("total"))
    )


class PostingSketches(KeyedTable):
    """Persisted HyperLogLog sketches of posting ids, one per city and run.

    A sketch takes at most 16 KB and has a standard error of 0.8%.
    """

    LOG_BUCKETS = 14

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "city_query string, pulled_at timestamp, sketch binary"
        super().__init__(spark, root, schema, ["city_query", "pulled_at"])

    def add(self, results: DataFrame) -> None:
        """Upsert sketches for `results`, which must hold complete runs. Re-adding a run replaces its sketches."""
        sketch = hll_sketch_agg("posting_id", self.LOG_BUCKETS).alias("sketch")
        with self.change() as txn:
            self.upsert(txn, get_valid_results(results).groupBy(*self.key).agg(sketch))

    def estimates(self) -> DataFrame:
        """Estimate per-run and cumulative distinct posting counts by city, using only the sketches."""
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy("city_query").orderBy("pulled_at")
        )
        return self.rows().select(
            *self.key,
            hll_sketch_estimate("sketch").alias("run_estimate"),
            hll_sketch_estimate(cumulative_sketch).alias("to_date_estimate"),
        )


class KnownIdFilter(TableSet):
    """A Bloom filter of posting ids, persisted as a table so that it can scale to any size.

    Each id sets a few bits within one 64-bit word, so building the filter is an aggregation by
    word and probing it is a join. It takes under 3.2 bytes per id and has a false positive rate of
    about 1%.
    """

    IDS_PER_WORD = 5
    BITS_PER_ID = 6
    MIN_WORDS = 1024

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, {"words": Table("word bigint, bits bigint")})

    def build(self, postings: DataFrame) -> None:
        """Rebuild the filter from the ids in `postings`."""
        id_count = postings.select(approx_count_distinct("posting_id", 0.02)).first()[0]
        num_words = max(self.MIN_WORDS, id_count // self.IDS_PER_WORD)
        with self.change() as txn:
            txn.replace(
                "words",
                postings.groupBy(self._word(num_words)).agg(
                    bit_or(self._bits()).alias("bits")
                ),
            )
            txn.mark("size", num_words)

    def screen(self, ids: DataFrame) -> DataFrame:
        """Return each distinct `posting_id` with a `maybe_stored` flag. False guarantees that the id is new."""
        probes = (
            ids.select("posting_id")
            .distinct()
            .select("*", self._word(self.marks["size"]))
        )
        all_bits_set = col("bits").bitwiseAND(self._bits()).eqNullSafe(self._bits())
        return probes.join(self.read("words"), "word", "left").select(
            "posting_id", all_bits_set.alias("maybe_stored")
        )

    @staticmethod
    def _word(num_words: int) -> Column:
        return pmod(xxhash64("posting_id"), lit(num_words)).alias("word")

    def _bits(self) -> Column:
        hash_expr = "xxhash64(posting_id, 'bits')"
        masks = [
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
            for n in range(self.BITS_PER_ID)
        ]
        return expr(" | ".join(masks))
