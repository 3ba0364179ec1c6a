"""Classify a posting's role from its text, to detect postings assigned to the wrong search title."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, concat, get, ifnull, lit, transform

from jobtide.functions.text import words
from jobtide.models.evaluation import Evaluation
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.runs import is_recent
from jobtide.workspace import JobFolder, save_table

NUM_HASHED_FEATURES = 1 << 15


def _with_tokens(postings: DataFrame) -> DataFrame:
    """Add `tokens`. Title words are more informative than description words, so they are separate features."""
    title_tokens = transform(words("title"), lambda word: concat(lit("title="), word))
    return postings.withColumn(
        "tokens", concat(title_tokens, words(ifnull("description", lit(""))))
    )


@dataclass(frozen=True)
class RoleModel:
    """Naive Bayes over hashed tokens. It trains in one pass, and its size is independent of the vocabulary."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, postings: DataFrame) -> "RoleModel":
        """Train the model to predict `title_bucket` from `title` and `description`."""
        if postings.isEmpty():
            raise ValueError("There is no posting to learn from")
        stages = [
            StringIndexer(inputCol="role", outputCol="label"),
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.1),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                _with_tokens(postings).withColumn("role", col("title_bucket"))
            )
        )

    @property
    def roles(self) -> list[str]:
        """The role labels seen in training, most frequent first."""
        return self.pipeline.stages[0].labels

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add `predicted_bucket`, and the model's probability for it as `confidence`."""
        scored = PipelineModel(self.pipeline.stages[1:]).transform(
            _with_tokens(postings)
        )
        return scored.select(
            *postings.columns,
            get(lit(self.roles), col("prediction").cast("int")).alias(
                "predicted_bucket"
            ),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def classify_roles(postings: DataFrame, folder: str) -> DataFrame:
    """Train on earlier postings, and write the model, all predictions and the accuracy to a new `folder`.

    If every posting is held out, no model is trained and the predictions are null.
    """
    spark = postings.sparkSession
    columns = [
        "posting_id",
        is_recent(postings).alias("held_out"),
        "title_bucket",
        "title",
        "description",
    ]
    with JobFolder(spark, "roles") as scratch:
        texts = scratch.stage("texts", deduplicate_postings(postings).select(*columns))
        if texts.filter("not held_out").isEmpty():
            null_cols = "string(null) as predicted_bucket", "double(null) as confidence"
            return save_table(
                texts.drop("title", "description").selectExpr("*", *null_cols),
                f"{folder}/predictions",
            )
        RoleModel.fit(texts.filter("not held_out")).pipeline.save(f"{folder}/model")
        model = RoleModel(PipelineModel.load(f"{folder}/model"))
        predictions = save_table(
            model.predict(texts).drop("title", "description"), f"{folder}/predictions"
        )

    hits = [
        col("title_bucket") == prediction
        for prediction in (col("predicted_bucket"), model.roles[0])
    ]
    Evaluation.measure(predictions.filter("held_out"), "accuracy", *hits).report(
        spark, folder
    )
    return predictions
