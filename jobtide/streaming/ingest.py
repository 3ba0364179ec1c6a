"""Streaming ingestion of runs from the landing folder."""

from pyspark.sql import DataFrame

from jobtide.config import SKILLS
from jobtide.functions.skills import SkillDictionary, validate_patterns
from jobtide.operators.searches import SearchPlan
from jobtide.plans.ingest import ingest_lines
from jobtide.sources.landing import stream_lines
from jobtide.sources.store import Store
from jobtide.streaming.runner import process_available


def ingest_stream(
    store: Store, landing: str, plan: SearchPlan, dictionary: SkillDictionary = SKILLS
) -> None:
    """Ingest the files that have landed since the last call, processing runs in arrival order.

    Each run should land atomically, for example by renaming its completed folder into `landing`;
    pages that arrive afterwards go to `late_pages`. The store is the only state: IDs never expire,
    a late run cannot overwrite a stored row, and replaying a run or batch is idempotent.
    """
    validate_patterns(store.spark, dictionary)

    def process_batch(lines: DataFrame, _: int) -> None:
        with store.change() as change:
            ingest_lines(store, change, lines, plan, dictionary, order="landed_at")

    process_available(
        stream_lines(store.spark, landing), f"{store.root}/_progress", process_batch
    )
