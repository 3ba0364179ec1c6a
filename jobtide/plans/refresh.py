"""Scheduled refresh job: ingest, validate, export."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from jobtide.config import SKILLS, TITLES
from jobtide.functions.skills import SkillDictionary
from jobtide.operators.searches import SearchPlan
from jobtide.plans.export import export_store
from jobtide.plans.ingest import ingest_landing
from jobtide.plans.validate import validate_store
from jobtide.sources.store import Store


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: ingested runs, validation report and exported record counts."""

    runs: list[datetime]
    report: DataFrame
    exported: dict[str, int]


def refresh(
    store: Store,
    landing_dir: str,
    export_dir: str,
    plan: SearchPlan,
    dictionary: SkillDictionary = SKILLS,
    roles: Sequence[str] = TITLES,
) -> RefreshResult:
    """Ingest the landed runs, validate the store and overwrite both exports.

    A failed validation raises `ValidationError` before the export, so the dashboard keeps its
    last known good files.
    """
    runs = ingest_landing(store, landing_dir, plan, dictionary)
    report = validate_store(store)
    return RefreshResult(runs, report, export_store(store, export_dir, roles))
