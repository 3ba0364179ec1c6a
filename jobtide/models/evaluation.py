"""Model evaluation on held-out postings."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from jobtide.sources import files

_EVALUATION_FILE = "evaluation.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """The mean of `metric` over the held-out `cases`, for the model and for a naive baseline."""

    metric: str
    cases: int
    model: float | None
    baseline: float | None

    @classmethod
    def measure(
        cls,
        held_out: DataFrame,
        metric: str,
        model_score: Column,
        baseline_score: Column,
    ) -> "Evaluation":
        """Average the model and baseline scores over the held-out rows."""
        means = [avg(score.cast("double")) for score in (model_score, baseline_score)]
        return cls(metric, *held_out.select(count("*"), *means).first())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Evaluation":
        """Load the evaluation from a job's output folder."""
        return cls(**json.loads(files.read_text(spark, f"{folder}/{_EVALUATION_FILE}")))

    def report(self, spark: SparkSession, folder: str) -> None:
        """Log the metrics and save them alongside the model."""
        log.info(
            "%s on %d held-out cases: %s, baseline %s",
            self.metric,
            self.cases,
            self.model,
            self.baseline,
        )
        files.write_text_atomic(
            spark, folder, _EVALUATION_FILE, json.dumps(asdict(self))
        )
