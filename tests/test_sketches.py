"""Tests that approximate results stay within their documented error bounds."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from jobtide.queries import estimates
from jobtide.reports import sketches
from tests.support import day, collect_dicts, select, collect_sorted_tuples


def generate_raw_results(
    spark, row_count, posting_id_expr, company_expr="'Acme'", run="0"
):
    fields = f"{posting_id_expr} + 1 as id, 'A' as title, struct({company_expr} as display_name) as company"
    return spark.range(row_count).selectExpr(
        "id as result_id",
        f"timestamp'{day(0).isoformat()}' + make_dt_interval(7 * int({run})) as pulled_at",
        "'Delhi' as city_query",
        f"to_json(struct({fields})) as payload",
    )


def assert_rank_error(values, row):
    quantile = row["pct"] / 100
    values = np.asarray(values)
    assert row["n"] == len(values) and row["estimate"] in values
    assert (values < row["estimate"]).sum() <= (quantile + 0.002) * len(values) + 1
    assert (values <= row["estimate"]).sum() >= (quantile - 0.002) * len(values) - 1


def test_salary_quantiles(spark, data_dir):
    sql = """
        SELECT city_query, bound, list(salary) AS found FROM salary_bounds WHERE salary IS NOT NULL GROUP BY ALL
    """
    salaries = {
        (row["city_query"], row["bound"]): row["found"] for row in select(sql, data_dir)
    }
    rows = collect_dicts(estimates.approx_salary_quantiles(spark, data_dir))
    assert len(rows) == len(sketches.PERCENTS) * len(salaries)
    for row in rows:
        assert_rank_error(salaries[row["city_query"], row["bound"]], row)


def test_salary_quantiles_for_large_city(spark):
    postings_df = spark.range(200_000).selectExpr(
        "string(id) as posting_id",
        "'Delhi' as city_query",
        "double(id) as salary_min",
        "double(null) as salary_max",
    )
    for row in collect_dicts(sketches.approx_salary_quantiles(postings_df)):
        assert_rank_error(np.arange(200_000), row)


def test_distinct_postings(spark, data_dir):
    sql = """
        SELECT city_query, pulled_at, count(DISTINCT posting_id) AS in_run,
               (SELECT count(DISTINCT posting_id) FROM valid_results o
                WHERE o.city_query = r.city_query AND o.pulled_at <= r.pulled_at) AS to_date
        FROM valid_results r GROUP BY city_query, pulled_at
    """
    exact_rows = sorted(tuple(row.values()) for row in select(sql, data_dir))
    for actual, expected in zip(
        collect_sorted_tuples(estimates.approx_distinct_postings(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(actual[i] - expected[i]) <= max(2, 0.03 * expected[i]) for i in (2, 3)
        )


def test_sketches_have_bounded_size_and_merge_across_loads(spark, tmp_path):
    for run in (0, 1, 1):
        sketches.PostingSketches(spark, tmp_path).add(
            generate_raw_results(spark, 60_000, f"id + {run} * 30000", run=run)
        )
    stored_sketches = sketches.PostingSketches(spark, tmp_path)
    actual = [
        row[1:]
        for row in collect_sorted_tuples(stored_sketches.estimates().drop("city_query"))
    ]
    assert np.allclose(actual, [(60_000, 60_000), (60_000, 90_000)], rtol=0.03)
    assert stored_sketches.rows().select(F.max(length("sketch"))).first()[0] < 17_000


def test_top_companies(spark, data_dir):
    sql = "SELECT company, count(*) AS n FROM valid_results WHERE company IS NOT NULL GROUP BY ALL"
    counts = {row["company"]: row["n"] for row in select(sql, data_dir)}
    total = sum(counts.values())
    actual = collect_sorted_tuples(estimates.approx_top_companies(spark, data_dir))
    assert {name for name, count in counts.items() if count >= 0.01 * total} <= {
        name for name, *_ in actual
    }
    for name, estimate, reported_total in actual:
        assert reported_total == total and counts[name] >= 0.005 * total
        assert abs(estimate - counts[name]) <= 0.0025 * total


def test_top_companies_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "case when id % 100 = 0 then 'at the threshold' when id % 210 = 1 then 'too small' else string(id) end"
    ((name, estimate, total),) = collect_sorted_tuples(
        sketches.approx_top_companies(
            generate_raw_results(spark, 200_000, "id", company_expr)
        )
    )
    assert (name, total) == ("at the threshold", 200_000) and abs(
        estimate - 2000
    ) <= 500


def test_known_ids(spark, data_dir):
    sql = "SELECT posting_id, posting_id IN (SELECT posting_id FROM postings) AS stored FROM valid_results"
    is_stored = {row["posting_id"]: row["stored"] for row in select(sql, data_dir)}
    actual = collect_sorted_tuples(estimates.approx_known_ids(spark, data_dir))
    assert [posting_id for posting_id, _ in actual] == sorted(is_stored)
    assert all(
        maybe_stored for posting_id, maybe_stored in actual if is_stored[posting_id]
    )
    false_positive_flags = [
        maybe_stored for posting_id, maybe_stored in actual if not is_stored[posting_id]
    ]
    assert sum(false_positive_flags) <= 0.015 * len(false_positive_flags) + 5


def test_id_filter_is_compact_and_reloads_from_disk(spark, tmp_path):
    def create_ids_df(start):
        return spark.range(start, start + 300_000).selectExpr(
            "string(id) as posting_id"
        )

    sketches.KnownIdFilter(spark, tmp_path).build(
        create_ids_df(0).union(create_ids_df(0))
    )
    id_filter = sketches.KnownIdFilter(spark, tmp_path)
    assert id_filter.screen(create_ids_df(0)).filter("not maybe_stored").isEmpty()
    assert (
        id_filter.screen(create_ids_df(300_000)).filter("maybe_stored").count()
        < 0.012 * 300_000
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 3.2 * 300_000
    )
