"""Tests for operators on large and skewed groups, run across many tasks and checked against pure Python."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, spark_partition_id

from jobtide.operators import components
from jobtide.operators.ranks import quantile, compute_value_ranks, with_running_total
from jobtide.operators.skew import join_skewed
from tests.support import find_connected_components, create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_quantiles_for_groups_spanning_partitions(spark):
    rng = Random(1)
    groups = {
        "hot": [rng.choice([5.0, rng.uniform(-9, 9)]) for _ in range(900)],
        None: [rng.random() for _ in range(301)],
        "pair": [1.0, 2.0],
        "one": [7.0],
    }
    rows = [
        {"group": group, "x": value}
        for group, values in groups.items()
        for value in [*values, None]
    ]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    ranks = compute_value_ranks(
        create_df(spark, "group string, x double", [*rows, {"group": "none"}]),
        ["group"],
        col("x"),
    )
    actual = dict(
        collect_sorted_tuples(
            ranks.groupBy("group").agg(
                array(*map(quantile, probabilities)).alias("quantiles")
            )
        )
    )
    assert actual.pop("none") == [None] * len(probabilities)
    assert actual == {
        group: pytest.approx(list(np.quantile(values, probabilities)))
        for group, values in groups.items()
    }


def test_running_totals_without_grouping_keys(spark):
    totals = with_running_total(spark.range(200), [], ["id"], col("id"))
    assert collect_sorted_tuples(totals) == [
        (number, sum(range(number)), sum(range(200))) for number in range(200)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, how):
    join_key = expr(
        "case when id % 10 < 5 then 0 when id % 10 < 8 then null else id end"
    ).alias("key")
    facts = spark.range(6000).select("id", join_key)
    lookup = spark.range(3000).selectExpr("id as key", "id * 2 as value")
    joined = join_skewed(facts, lookup, ["key"], ["id"], how)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        facts.join(lookup, "key", how)
    )
    rows_per_partition = Counter(
        collect_sorted_tuples(joined.select(spark_partition_id()))
    )
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


def assert_components(spark, memberships):
    rows = [{"link": str(link), "item": str(item)} for link, item in memberships]
    components_df = components.connected_components(
        create_df(spark, "link string, item string", rows)
    )
    labels = collect_sorted_tuples(components_df, "component", "item")
    assert len({item for _, item in labels}) == len(labels)
    expected = find_connected_components((row["link"], row["item"]) for row in rows)
    assert {
        group
        for group in find_connected_components(labels) ^ expected
        if len(group) > 1
    } == set()


def test_components_with_long_chain(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    assert_components(
        spark, [(link, link + offset) for link in range(1500) for offset in (0, 1)]
    )


def test_components_with_hot_link_and_item_keys(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    rng = Random(2)
    random_edges = [(rng.randrange(900), rng.randrange(1500)) for _ in range(1000)]
    hot_key_edges = [("hot", item) for item in range(1400, 2400)] + [
        (link, "hub") for link in range(850, 1800)
    ]
    assert_components(spark, random_edges + hot_key_edges)


def test_components_with_multiple_merges_per_task(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 1)
    rng = Random(3)
    assert_components(
        spark, [(rng.randrange(120_000), rng.randrange(150_000)) for _ in range(90_000)]
    )
