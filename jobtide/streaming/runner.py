"""Run a streaming query over all available data, with exactly-once writes."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobtide.session import is_local, get_shuffle_partitions
from jobtide.sources import files
from jobtide.sources.table_set import Change, TableSet

# Each batch adds a folder to every table it appends to. Tables above this limit are compacted.
MAX_FOLDERS = 100

_STATE_STORE = "spark.sql.streaming.stateStore"
# Ids never expire and late rows are never dropped, so state is unbounded. RocksDB keeps it off-heap.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available(
    stream: DataFrame,
    checkpoint_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the offsets saved in `checkpoint_dir`, then stop."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    with _override_settings(stream.sparkSession, _stream_settings(stream.sparkSession)):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_into(
    tables: TableSet,
    stream: DataFrame,
    apply_batch: Callable[[Change, DataFrame], None],
    mode: str = "append",
) -> None:
    """Run `process_available` on a stream, applying each batch to `tables` exactly once.

    The batch id is committed together with the batch's writes. If Spark stops before updating its
    checkpoint, it replays the batch, and the stored id shows that it has already been applied.
    """
    checkpoint_dir = f"{tables.root}/_progress"
    if "batch" in tables.marks:
        # Without the checkpoint, batch ids would restart at 0 and new rows would be skipped as replays.
        files.require_exists(tables.spark, checkpoint_dir, "saved stream position")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.marks.get("batch", -1):
            # The batch must still be consumed for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with tables.change() as change:
            apply_batch(change, batch_df)
            change.mark("batch", batch_id)

    process_available(stream, checkpoint_dir, on_batch, mode)
    for name, folders in tables.listing.folders.items():
        if len(folders) > MAX_FOLDERS:
            tables.compact(name)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(
            min(cores, get_shuffle_partitions(spark))
        )
    return settings


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them on start, so they can be restored right after."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
