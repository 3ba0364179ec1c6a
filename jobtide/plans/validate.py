"""Validation job: run integrity checks on the store, persist the report and raise on failure."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobtide import schemas
from jobtide.reports.integrity import validation_report
from jobtide.sources.store import Store
from jobtide.sources.table_set import Table, TableSet


class ValidationError(RuntimeError):
    """Raised when a store check fails. The report is already saved in the validation history."""


def _open_history(store: Store) -> TableSet:
    tables = {"history": Table(schemas.VALIDATION_HISTORY)}
    return TableSet(store.spark, f"{store.root}/validation", tables)


def read_validation_history(store: Store) -> DataFrame:
    """Return all recorded reports, one row per check and `validated_at`."""
    return _open_history(store).read("history")


def record_validation(store: Store, validated_at: datetime | None = None) -> DataFrame:
    """Validate the store, append the report to the history and return it, even if checks fail."""
    report = validation_report(store.postings(), store.tags(), store.run_log())
    with _open_history(store).change() as change:
        return change.append(
            "history",
            report.withColumn("validated_at", lit(validated_at or datetime.now(UTC))),
        )


def raise_on_failure(report: DataFrame) -> None:
    """Raise `ValidationError` if any check has status FAIL. Warnings do not raise."""
    if failed := report.filter("status = 'FAIL'").first():
        raise ValidationError(
            f"{failed.check_name}: {failed.observed} offenders, such as {failed.sample}"
        )


def validate_store(store: Store, validated_at: datetime | None = None) -> DataFrame:
    """Record and return a validation report, raising `ValidationError` if any check failed."""
    report = record_validation(store, validated_at)
    raise_on_failure(report)
    return report
