"""Store a tokenized corpus in Re-Pair compressed shards that support random access.

A corpus folder contains two Parquet tables. `shards` has one row per shard, with its serialized grammar
(see `Grammar.to_bytes`) and its documents' ids and token counts. Each task writes one `part`, a range
partition of the documents, with `offset` relative to the start of that part. `parts` records each
part's start offset in the corpus. It is written last, so a folder without it is an incomplete write.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from jobtide.functions.windows import global_window
from jobtide.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    Batches,
    WorkerCache,
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    split_text_batches,
)
from jobtide.llm.columns import valid_utf8_text
from jobtide.llm.grammar import Grammar
from jobtide.llm.token_ids import TokenEncoder
from jobtide.sources import files

SHARD_TEXT_BYTES = 2 << 20
SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "alphabet binary, rules binary, lengths binary, sequence binary"
)
PARTS_SCHEMA = "part int, part_start long, part_tokens long"
_ENCODER_CACHE = WorkerCache(TokenEncoder)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to a new `folder`, sorted by `doc_id`.

    Null or empty text produces only `end_id`. Every row is written, including duplicates; ties on id
    are broken by text, and null ids sort last. A shard holds documents totalling at most
    `shard_text_bytes` of text, or a single longer document. Empty input produces a corpus with no
    shards, and other columns are ignored.
    """
    spark = documents.sparkSession
    sort_key = col("doc_id").asc_nulls_last()
    sorted_documents = (
        documents.select(col("doc_id").cast("long"), valid_utf8_text())
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
        .withColumn("part", spark_partition_id())
    )
    encode_shards = partial(
        _encode_shards, files.read_text(spark, tokenizer_file), end_id, shard_text_bytes
    )
    map_batches(sorted_documents, encode_shards, SHARDS_SCHEMA).write.options(
        **LARGE_ROW_PARQUET_OPTIONS
    ).parquet(f"{folder}/shards")

    cumulative_window = (
        global_window()
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    part_sizes = (
        _read_shards(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(cumulative_window) - col("part_tokens")
    part_sizes.select(
        "part", part_start.alias("part_start"), "part_tokens"
    ).write.parquet(f"{folder}/parts")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers and includes the end-of-document id.
    """
    return map_batches(
        _read_shards_with_global_offsets(spark, folder),
        _decode_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the token range [`start`, `end`), returning `start` and `ids` for each overlapping shard."""
    shard_overlaps = greatest("offset", lit(start)) < least(
        col("offset") + col("n_tokens"), lit(end)
    )
    part_overlaps = (col("part_start") < end) & (
        col("part_start") + col("part_tokens") > start
    )
    first_part, last_part = (
        _read_parts(spark, folder)
        .filter(part_overlaps)
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    shards = _read_shards_with_global_offsets(spark, folder).filter(
        col("part").between(lit(first_part), lit(last_part)) & shard_overlaps
    )
    return map_batches(
        shards, partial(_decode_range, start, end), "start long, ids binary"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")


def _read_shards_with_global_offsets(spark: SparkSession, folder: str) -> DataFrame:
    # `parts` is small enough to broadcast: three numbers per shuffle partition of the write.
    shards = _read_shards(spark, folder).join(
        broadcast(_read_parts(spark, folder)), "part"
    )
    return shards.withColumn("offset", col("part_start") + col("offset"))


def _encode_shards(
    tokenizer: str, end_id: int, shard_text_bytes: int, batches: Batches
) -> Batches:
    offset = 0
    with _ENCODER_CACHE.made_from(tokenizer) as encoder:
        for batch in split_text_batches(batches, shard_text_bytes):
            ids, offsets = encoder.encode(batch["text"])
            ids, single_row_offsets = np.insert(ids, offsets[1:], end_id), np.array(
                [0, len(batch)]
            )
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": list_array(batch["doc_id"], single_row_offsets),
                    "doc_tokens": list_array(np.diff(offsets) + 1, single_row_offsets),
                    **{
                        name: [field]
                        for name, field in Grammar.of(ids).to_bytes().items()
                    },
                }
            )
            offset += len(ids)


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _decode_documents(batches: Batches) -> Batches:
    for shard in _rows(batches):
        offsets = lengths_to_offsets(shard["doc_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["offset"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(
                    Grammar.from_bytes(shard).decode(0, shard["n_tokens"]), offsets
                ),
            }
        )


def _decode_range(start: int, end: int, batches: Batches) -> Batches:
    for shard in _rows(batches):
        local_start = max(start - shard["offset"], 0)
        local_end = min(end - shard["offset"], shard["n_tokens"])
        ids = Grammar.from_bytes(shard).decode(local_start, local_end)
        yield pa.record_batch(
            {"start": [shard["offset"] + local_start], "ids": [ids.tobytes()]}
        )
