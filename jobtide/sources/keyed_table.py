"""Merge-on-read table whose upsert cost scales with the changed rows rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from jobtide.operators.bounded import filter_by_keys
from jobtide.sources.table_set import Change, Table, TableSet


class KeyedTable(TableSet):
    """Table with one row per key. Upserts append a delta layer, and reads return the latest row per key.

    Once there are `max_layers` layers, the next upsert compacts the small ones into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        max_layers: int = 16,
    ) -> None:
        super().__init__(spark, root, {"rows": Table(f"{schema}, layer bigint")})
        self.key = list(key)
        self.max_layers = max_layers

    def rows(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those matching `touched_by` on the first key column."""
        df = self.read("rows")
        if touched_by is not None and self._layer_count():
            df = filter_by_keys(df, touched_by, self.key[0])
        if self._layer_count() > 1:
            df = self._newest(df)
        return df.select(*self.key, *df.drop(*self.key, "layer").columns)

    def upsert(self, change: Change, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. `updates_df` must have one row per key."""
        delta_df = updates_df.withColumn("layer", lit(self.listing.version + 1))
        if self._layer_count() < self.max_layers:
            change.append("rows", delta_df)
        else:
            small_folders = self.small_folders("rows")
            stored_df = self.read_folders("rows", small_folders)
            change.rewrite(
                "rows",
                small_folders,
                self._newest(stored_df.union(delta_df.select(*stored_df.columns))),
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(*self.key).columns), "layer").alias(
            "newest"
        )
        return df.groupBy(*self.key).agg(latest_row).select(*self.key, "newest.*")

    def _layer_count(self) -> int:
        return len(self.listing.folders.get("rows", []))
