"""Estimate each skill's effect on pay, controlling for role and other skills."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, lit, log, when

from jobtide.operators.bounded import collect_arrow_bounded, create_local_df
from jobtide.operators.pairs import explode_pairs
from jobtide.operators.tagging import with_tags
from jobtide.reports.salaries import get_postings_with_pay
from jobtide.sources.settings import MAX_SKILLS

SCHEMA = "skill string, posting_count bigint, pay_factor double"

# Skill names never contain a pipe, so this term cannot collide with one.
_ROLE_TERM = "|role"


def estimate_skill_salary_effects(
    postings: DataFrame,
    tags: DataFrame,
    role: str = "business analyst",
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate each skill's pay multiplier with a ridge regression of log pay on the skills and `role`.

    Spark aggregates all postings into the normal equations in one pass. Their size depends only on the
    number of skills, and solving them gives the exact minimum without iterating over the data.
    """
    terms = when(
        col("title_bucket") == role, array_append("skills", _ROLE_TERM)
    ).otherwise(col("skills"))
    # The null term appended to every posting is the intercept.
    skill_sets = (
        with_tags(get_postings_with_pay(postings), tags)
        .groupBy(array_append(terms, lit(None).cast("string")).alias("skills"))
        .agg(F.count("*").alias("postings"), F.sum(log("pay")).alias("log_pay"))
    )
    sums = (
        explode_pairs(skill_sets, "skills", "a", "b")
        .groupBy("a", "b")
        .agg(F.sum("postings"), F.sum("log_pay"))
    )
    entries = collect_arrow_bounded(
        sums.toDF("a", "b", "postings", "log_pay"),
        MAX_SKILLS**2 // 2,
        "pairs of skills",
    )

    distinct = entries["a"].unique()
    names, (row_idx, col_idx) = distinct.to_pylist(), (
        pc.index_in(entries[side], distinct).to_numpy() for side in "ab"
    )
    gram = np.zeros((len(names), len(names)))
    target = np.zeros(len(names))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = entries["postings"].to_numpy()
    target[row_idx[row_idx == col_idx]] = entries["log_pay"].to_numpy()[
        row_idx == col_idx
    ]
    ridge = np.diag([0.0 if name is None else penalty for name in names])
    factors = np.exp(np.linalg.solve(gram + ridge, target))
    rows = [
        (name, int(count), float(factor))
        for name, count, factor in zip(names, gram.diagonal(), factors)
        if name not in (None, _ROLE_TERM)
    ]
    return create_local_df(postings.sparkSession, rows, SCHEMA)
