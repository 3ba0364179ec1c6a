"""Estimate pay for every posting, including those with no stated salary.

Log pay is modelled by a ridge regression on title words, skills, role and category, plus city and company
effects. City and company cardinality grows with the data, so those effects are joined from tables
rather than stored as coefficients that every task would have to hold. Both parts minimize absolute
error, which makes them robust to salaries in the wrong unit and to widely repeated placeholder values.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    transform,
)

from jobtide.functions.numbers import pay
from jobtide.functions.text import words
from jobtide.models.evaluation import Evaluation
from jobtide.operators.ranks import quantile, compute_value_ranks
from jobtide.operators.runs import is_recent
from jobtide.operators.skew import join_skewed
from jobtide.operators.tagging import with_tags
from jobtide.schemas import column_names
from jobtide.workspace import materialize, save_table

ESTIMATES_SCHEMA = (
    "posting_id string, held_out boolean, pay double, estimated_pay double"
)
NUM_HASHED_FEATURES = 1024
GROUP_COLUMNS = ("city_query", "company")
# Shrinkage pseudo-count: a group's effect is shrunk as if it had this many extra postings with zero effect.
PRIOR_POSTINGS = 3
# Iteratively reweighted least squares: each refit weights a posting by 1 / max(|residual|, SMALL_ERROR).
NUM_REFITS = 3
SMALL_ERROR = 0.05


def _feature_tokens() -> Column:
    fields = [
        concat(lit(f"{name}="), name)
        for name in ("title_bucket", "category", "contract_type")
    ]
    skills = transform("skills", lambda skill: concat(lit("skill="), skill))
    return concat(words("title"), skills, array_compact(array(*fields)))


def _add_group_effect(scored: DataFrame, group: str, effects: DataFrame) -> DataFrame:
    joined = join_skewed(scored, effects, [group], ["posting_id"], "left")
    return joined.withColumn(
        "log_estimate", expr("log_estimate + ifnull(effect, 0)")
    ).drop("effect")


@dataclass(frozen=True)
class SalaryModel:
    """A fitted regression and one table of effects for each column in `GROUP_COLUMNS`."""

    regression: PipelineModel
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "SalaryModel":
        """Train on rows from `build_model_inputs` that have non-null pay."""
        log_pay = log("pay")
        residual = log_pay - col("log_estimate")
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        )
        ridge = LinearRegression(
            solver="normal", regParam=1e-3, standardization=False, weightCol="weight"
        )
        pipeline = Pipeline(stages=[hashing_tf, ridge.setPredictionCol("log_estimate")])
        labelled = train_df.withColumns({"label": log_pay, "weight": lit(1.0)})
        regression = pipeline.fit(labelled)
        for _ in range(NUM_REFITS):
            weight = 1 / greatest(F.abs(residual), lit(SMALL_ERROR))
            reweighted = regression.transform(labelled).withColumn("weight", weight)
            regression = pipeline.fit(reweighted.select(labelled.columns))

        scored = materialize(
            regression.transform(train_df).select(
                "posting_id", *GROUP_COLUMNS, "pay", "log_estimate"
            )
        )
        # Rounded residuals have low cardinality, so the exact median needs little memory even for large groups.
        effect = (
            F.median(F.round(residual, 2)) * count("*") / (count("*") + PRIOR_POSTINGS)
        ).alias("effect")
        effects = {}
        for group in GROUP_COLUMNS:
            effects[group] = materialize(
                scored.filter(isnotnull(group)).groupBy(group).agg(effect)
            )
            scored = _add_group_effect(scored, group, effects[group])
        return cls(regression, effects)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SalaryModel":
        """Load the model saved in `folder`."""
        effects = {
            group: spark.read.schema(f"{group} string, effect double").parquet(
                f"{folder}/{group}"
            )
            for group in GROUP_COLUMNS
        }
        return cls(PipelineModel.load(f"{folder}/regression"), effects)

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.regression.save(f"{folder}/regression")
        for group, effects in self.effects.items():
            effects.write.parquet(f"{folder}/{group}")

    def estimate(self, inputs: DataFrame) -> DataFrame:
        """Add `estimated_pay` to the output of `build_model_inputs`. An unseen city or company has zero effect."""
        scored = self.regression.transform(inputs)
        for group, effects in self.effects.items():
            scored = _add_group_effect(scored, group, effects)
        return scored.select(
            *inputs.columns, exp("log_estimate").alias("estimated_pay")
        )


def build_model_inputs(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Build the features and target for each posting, flagging the last four weeks as `held_out`."""
    return with_tags(postings, tags).select(
        "posting_id",
        is_recent(postings).alias("held_out"),
        pay().alias("pay"),
        _feature_tokens().alias("tokens"),
        *GROUP_COLUMNS,
    )


def estimate_salaries(postings: DataFrame, tags: DataFrame, folder: str) -> DataFrame:
    """Train on earlier postings, and write the model, all estimates and the error to a new `folder`.

    If no earlier posting has pay, no model is trained and the estimates are null.
    """
    spark = postings.sparkSession
    inputs = materialize(build_model_inputs(postings, tags))
    train_df = inputs.filter("pay is not null and not held_out")
    if train_df.isEmpty():
        null_estimates = inputs.withColumn("estimated_pay", lit(None).cast("double"))
        return save_table(
            null_estimates.select(*column_names(ESTIMATES_SCHEMA)),
            f"{folder}/estimates",
        )
    SalaryModel.fit(train_df).save(f"{folder}/model")
    scored = SalaryModel.load(spark, f"{folder}/model").estimate(inputs)
    estimates = save_table(
        scored.select(*column_names(ESTIMATES_SCHEMA)), f"{folder}/estimates"
    )
    _evaluate_held_out_error(estimates, train_df).report(spark, folder)
    return estimates


def _evaluate_held_out_error(estimates: DataFrame, train_df: DataFrame) -> Evaluation:
    """Compute the held-out absolute log error, against a baseline that predicts the training set's median pay."""
    median = (
        compute_value_ranks(train_df, [], col("pay")).select(quantile(0.5)).scalar()
    )
    errors = [
        F.abs(log(prediction / col("pay")))
        for prediction in (col("estimated_pay"), median)
    ]
    return Evaluation.measure(
        estimates.filter("held_out and pay is not null"), "absolute log error", *errors
    )
