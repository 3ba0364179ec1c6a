"""Replay stored tables as streams to backfill a streaming job's tables."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, unix_micros, xxhash64

from jobtide.sources import files
from jobtide.workspace import JobFolder

# Small row groups let Spark split a delivery across many tasks even when it has few files.
_ROW_GROUP_BYTES = 4 << 20


def stream_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the Parquet files under `folder`, including its subfolders, as a stream."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


class Replay(JobFolder):
    """Temporary folder for replaying tables, unchanged, as a series of file deliveries."""

    def __init__(self, spark: SparkSession, parts: int = 3) -> None:
        super().__init__(spark, "replay")
        self.parts = parts
        self._names: list[str] = []

    def in_order(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return a stream of `df` delivered in consecutive, equal intervals of `time_col`."""
        micros = unix_micros(time_col)
        start, end = df.select(F.min(micros), F.max(micros)).first()
        interval = ((end or 0) - (start or 0)) // self.parts + 1
        return self._stream(
            df, expr(f"(unix_micros({time_col}) - ({start or 0})) div {interval}")
        )

    def scattered(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return a stream of `df` hash-partitioned into deliveries by `key_cols`."""
        return self._stream(df, pmod(xxhash64(*key_cols), lit(self.parts)))

    def deliveries(self) -> Iterator[int]:
        """On each iteration, publish the next partition of every table and yield its index."""
        for part in range(self.parts):
            for name in self._names:
                staged_path = self.path(f"{name}-waiting/part={part}")
                if files.exists(self.spark, staged_path):
                    files.publish(
                        self.spark, staged_path, self.path(f"{name}/delivery-{part}")
                    )
            yield part

    def _stream(self, df: DataFrame, part_expr: Column) -> DataFrame:
        name = f"table-{len(self._names)}"
        self._names.append(name)
        writer = df.withColumn("part", part_expr).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("part").parquet(self.path(f"{name}-waiting"))
        files.make_folder(self.spark, self.path(name))
        return stream_folder(self.spark, self.path(name), df.schema.toDDL())
