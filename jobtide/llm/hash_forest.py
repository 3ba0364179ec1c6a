"""Approximate maximum inner product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Vectors are hash-partitioned into shards of bounded size. Each tree hashes a vector to the sign bits
of 64 random projections and stores the hashes in a sorted array, so vectors that share a prefix with
a query form a contiguous range. A search starts at the longest prefix matched in any tree, then
shortens the prefix in all trees at once until enough candidates have been scored.

Within a shard, an extra coordinate gives all vectors the same norm, which reduces maximum inner
product to minimum angle (Neyshabur and Srebro, 2015). Queries are replicated to every shard in blocks.
"""

import json
import math
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from jobtide.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    flatten_text_bytes,
    prepare_session,
    concat_ranges,
)
from jobtide.sources import files

HASH_BITS = 64
NUM_TREES = 128
TARGET_RECALL = 0.95
# A vector counts as one row per ROW_COMPONENTS dimensions, so these limits also bound the size in bytes.
SHARD_ROWS = 32_768
BLOCK_ROWS = 32_768
ROW_COMPONENTS = 128
_QUERIES_PER_BATCH = 64
_TREE_SCHEMA = "dimensions int, shard int, tree int, hashes binary, places binary, vec_ids binary, vectors binary"


@dataclass(frozen=True)
class HashForest:
    """A vector index. `trees` has one row per shard and tree, each holding a slice of the shard's vectors."""

    trees: DataFrame
    shards: int
    seed: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = NUM_TREES,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ) -> "HashForest":
        """Index each `embedding` by its `vec_id`.

        Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a
        null or non-finite component. Rows are deduplicated, and other columns are ignored.
        """
        prepare_session(vectors.sparkSession)
        n_shards = max(1, math.ceil(_rows(vectors) / shard_rows))
        shard = pmod(xxhash64("vec_id", "embedding"), lit(n_shards)).cast("int")
        grouped = (
            _filter_valid_vectors(vectors)
            .withColumn("shard", shard)
            .groupBy("dimensions", "shard")
        )
        return cls(
            grouped.applyInArrow(
                lambda rows: _build_trees(rows, trees, seed), _TREE_SCHEMA
            ),
            n_shards,
            seed,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory at `path` so later searches do not have to rebuild it.

        `forest.json` is written last, so a directory without it is incomplete.
        """
        self.trees.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(f"{path}/trees")
        metadata = json.dumps({"shards": self.shards, "seed": self.seed})
        files.write_text_atomic(self.trees.sparkSession, path, "forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HashForest":
        """Load the index saved at `path`."""
        metadata = json.loads(files.read_text(spark, f"{path}/forest.json"))
        return cls(spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/trees"), **metadata)

    def search(
        self, queries: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, one-based `rank`, `vec_id` and exact `score`.

        The search stops once a vector as close as the k-th result would have been found with
        probability `recall`. With fewer than `k` candidates, it reaches the root and returns them all.
        Each query is compared with vectors of the same dimension, excluding those with its own id.
        Ties are broken by ascending id, and each id is returned once, with its best score. Queries are
        filtered as in `build`, and the result is empty if the index or `queries` is empty.
        """
        prepare_session(queries.sparkSession)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(_rows(queries) / BLOCK_ROWS, parallelism / self.shards)
        )
        replicated_queries = _filter_valid_vectors(queries).select(
            "*",
            pmod(xxhash64("vec_id", "embedding"), lit(n_blocks))
            .cast("int")
            .alias("block"),
            explode(sequence(lit(0), lit(self.shards - 1))).alias("shard"),
        )
        replicated_trees = self.trees.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        cogroup_keys = ("dimensions", "shard", "block")
        seed = self.seed
        candidates = (
            replicated_trees.groupBy(*cogroup_keys)
            .cogroup(replicated_queries.groupBy(*cogroup_keys))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k, recall, seed),
                "query_id long, vec_id long, score double",
            )
        )
        best_scores = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return best_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def measure_recall(
        self, queries: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> float | None:
        """Measure the recall@k of `search` against an exhaustive search."""
        approximate = self.search(queries, k, recall).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        exact = self.search(queries, k, recall=1).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return exact.agg(avg(coalesce("found", lit(0)))).first()[0]


def _rows(vectors: DataFrame) -> int:
    return (
        vectors.agg(F.sum(ceil(array_size("embedding") / ROW_COMPONENTS))).first()[0]
        or 0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return (
        vectors.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        .filter(isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0))
        .distinct()
        .withColumn("dimensions", size("embedding"))
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(axis=1)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def _hash_strings(unit_vectors: np.ndarray, seed: int, tree: int) -> np.ndarray:
    hyperplanes = np.random.default_rng([seed, tree]).standard_normal(
        (unit_vectors.shape[1], HASH_BITS), np.float32
    )
    return (
        np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )


def _build_trees(rows: pa.Table, trees: int, seed: int) -> pa.Table:
    vectors = _to_embedding_matrix(rows)
    norms = _norms(vectors)
    unit_vectors = np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    ).astype(np.float32)
    slices = zip(
        np.array_split(rows["vec_id"].to_numpy(), trees), np.array_split(vectors, trees)
    )
    tree_tables = []
    for tree, (ids, vector_slice) in enumerate(slices):
        hashes = _hash_strings(unit_vectors, seed, tree)
        order = np.argsort(hashes).astype(np.int32)
        arrays = {
            "hashes": hashes[order],
            "places": order,
            "vec_ids": ids,
            "vectors": vector_slice,
        }
        key = {
            "dimensions": rows["dimensions"][:1],
            "shard": rows["shard"][:1],
            "tree": pa.array([tree], pa.int32()),
        }
        tree_tables.append(
            pa.table(key | {name: [array.tobytes()] for name, array in arrays.items()})
        )
    return pa.concat_tables(tree_tables)


class _Shard:
    """In-memory trees and vectors for one shard."""

    def __init__(self, rows: pa.Table) -> None:
        def decode_column(name: str, dtype: type) -> np.ndarray:
            return flatten_text_bytes(rows[name].combine_chunks())[0].view(dtype)

        self.ids = decode_column("vec_ids", np.int64)
        self.vectors = decode_column("vectors", np.float64).reshape(len(self.ids), -1)
        self.hashes = decode_column("hashes", np.uint64).reshape(len(rows), -1)
        self.places = decode_column("places", np.int32)
        self.longest = _norms(self.vectors).max()

    def prefix_ranges(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the range in `places` for each query hash prefix, indexed by query, start/end, depth and tree."""
        suffix_masks = np.array(
            [(1 << (HASH_BITS - depth)) - 1 for depth in range(HASH_BITS + 1)],
            np.uint64,
        )
        bounds = np.empty(
            (len(query_hashes), 2, HASH_BITS + 1, len(self.hashes)), np.int64
        )
        for tree, hashes in enumerate(self.hashes):
            probe_hashes = query_hashes[:, tree, None]
            tree_offset = tree * len(hashes)
            bounds[:, 0, :, tree] = tree_offset + np.searchsorted(
                hashes, probe_hashes & ~suffix_masks
            )
            bounds[:, 1, :, tree] = tree_offset + np.searchsorted(
                hashes, probe_hashes | suffix_masks, "right"
            )
        return bounds

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        bounds: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores found by progressively shortening the longest matched prefix."""
        (starts, ends), score_upper_bound = (
            bounds,
            self.longest * _norms(query[None])[0],
        )
        candidate_counts = (ends - starts).sum(axis=1)
        is_scored = self.ids == query_id
        is_visited = is_scored.copy()
        prev_starts = starts[-1]
        prev_ends = starts[-1]
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for depth in np.flatnonzero(np.diff(candidate_counts, append=0))[::-1]:
            new_positions = concat_ranges(
                np.append(starts[depth], prev_ends),
                np.append(prev_starts - starts[depth], ends[depth] - prev_ends),
            )
            prev_starts = starts[depth]
            prev_ends = ends[depth]
            is_visited[self.places.take(new_positions)] = True
            new_candidates = np.flatnonzero(is_visited & ~is_scored)
            is_scored[new_candidates] = True

            inner_products = np.einsum(
                "ij,j->i", self.vectors.take(new_candidates, axis=0), query
            )
            meets_cutoff = inner_products >= (
                scores[-1] if len(ids) == k else -math.inf
            )
            ids, scores = _top_k(
                np.append(ids, self.ids[new_candidates[meets_cutoff]]),
                np.append(scores, inner_products[meets_cutoff]),
                k,
            )
            if len(ids) == k:
                bit_collision_prob = (
                    1
                    - math.acos(max(-1, min(1, scores[-1] / score_upper_bound)))
                    / math.pi
                )
                if (1 - bit_collision_prob**depth) ** len(self.hashes) < 1 - recall:
                    break
        return ids, scores


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _search_shard(
    trees: pa.Table, queries: pa.Table, k: int, recall: float, seed: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(trees) and len(queries):
        shard = _Shard(trees)
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(queries)
        unit_vectors = np.pad(
            vectors / _norms(vectors)[:, None], ((0, 0), (0, 1))
        ).astype(np.float32)
        query_hashes = np.column_stack(
            [
                _hash_strings(unit_vectors, seed, tree)
                for tree in trees["tree"].to_pylist()
            ]
        )
        for rows in batched(range(len(vectors)), _QUERIES_PER_BATCH):
            for row, bounds in zip(rows, shard.prefix_ranges(query_hashes[list(rows)])):
                ids, scores = shard.nearest(
                    query_ids[row], vectors[row], bounds, k, recall
                )
                results.append((np.full(len(ids), query_ids[row]), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
