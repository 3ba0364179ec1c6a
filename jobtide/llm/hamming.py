"""Cluster 64-bit fingerprints by Hamming distance using multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each with its own hash table. If the sum of (radius + 1) over
all segments exceeds the maximum distance, any two fingerprints within that distance are within the
radius in at least one segment. Each fingerprint therefore probes a small Hamming ball in every
table, and the candidates are verified using the full distance.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, desc

from jobtide.llm.batches import (
    Batches,
    chunk_ranges_by_size,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    rebatch_by_key,
)
from jobtide.operators.bounded import broadcast_if_small
from jobtide.operators.components import connected_components
from jobtide.workspace import materialize

BLOCK_ROWS = 1_024
_COMPARISONS_PER_BATCH = 1 << 19


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign a connected `component` to each distinct `fingerprint` with a neighbour within `max_distance`.

    By default a segment has about log2(n) bits, which keeps buckets small; `n_segments` does not
    affect the result. A skewed bucket with more than `block_rows` entries or probes is split into
    blocks, and each (probe block, entry block) pair is compared as a separate tile. Tasks emit only
    spanning edges rather than every pair in a dense cluster.
    """
    n_segments = n_segments or max(
        2, min(max_distance + 1, 8, round(64 / math.log2(fingerprints.count() + 2)))
    )
    lookups = _build_bucket_lookups(fingerprints, max_distance, n_segments)
    block_predicates = {"entry_blocks": col("stored"), "probe_blocks": ~col("stored")}
    skewed_buckets = (
        lookups.groupBy("bucket")
        .agg(
            *[
                ceil(count_if(predicate) / block_rows).alias(name)
                for name, predicate in block_predicates.items()
            ]
        )
        .filter("entry_blocks > 1 or probe_blocks > 1")
    )
    sized_lookups = lookups.join(
        broadcast_if_small(skewed_buckets), "bucket", "left"
    ).fillna(1, list(block_predicates))
    tiled_lookups = (
        sized_lookups.filter("entry_blocks > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), if(stored, entry_blocks, probe_blocks)) as own",
            "explode(sequence(0L, if(stored, probe_blocks, entry_blocks) - 1)) as met",
        )
        .selectExpr(
            "xxhash64(bucket, if(stored, own, met), if(stored, met, own)) as tile",
            "stored",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", desc("stored"), "fingerprint")
    )
    edges = map_batches(
        tiled_lookups,
        partial(_find_spanning_edges, max_distance),
        "link long, item long",
    )
    components = connected_components(
        materialize(edges.distinct()).selectExpr("string(link)", "string(item)")
    )
    return components.selectExpr(
        "bigint(item) as fingerprint", "bigint(component) as component"
    )


def _build_bucket_lookups(
    fingerprints: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Return each fingerprint's own `bucket` in every table (`stored` is true) and the buckets it probes."""
    lookup_exprs = []
    for segment in range(n_segments):
        bits = [
            1 << bit
            for bit in range(
                64 * segment // n_segments, 64 * (segment + 1) // n_segments
            )
        ]
        radius = (max_distance + 1 + segment) // n_segments - 1
        hamming_ball = [
            (False, sum(flips))
            for n_flips in range(radius + 1)
            for flips in combinations(bits, n_flips)
        ]
        for is_stored, flips in [(True, 0), *hamming_ball] if hamming_ball else []:
            mask, flips = np.array([sum(bits), flips], np.uint64).view(np.int64)
            lookup_exprs.append(
                f"struct({segment} as segment, {mask}L as mask, {flips}L as flips, {is_stored} as stored)"
            )
    # When two segment values differ, only the larger probes the smaller, which halves the number of probes.
    return (
        fingerprints.selectExpr(
            "fingerprint", f"inline(array({', '.join(lookup_exprs)}))"
        )
        .filter("((fingerprint & mask) ^ flips) <= (fingerprint & mask)")
        .selectExpr(
            "xxhash64(segment, (fingerprint & mask) ^ flips) as bucket",
            "stored",
            "fingerprint",
        )
    )


def _find_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        is_stored = batch["stored"].to_numpy(zero_copy_only=False)
        tile_starts = find_run_starts(batch["tile"].to_numpy())
        probes = np.flatnonzero(~is_stored)
        probe_tiles = np.searchsorted(tile_starts, probes, "right") - 1
        entry_starts = tile_starts[probe_tiles]
        entry_counts = np.add.reduceat(is_stored.astype(np.int64), tile_starts)[
            probe_tiles
        ]

        unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_fingerprints))
        for start, end in chunk_ranges_by_size(
            lengths_to_offsets(entry_counts), _COMPARISONS_PER_BATCH
        ):
            probe_indices = np.repeat(probes[start:end], entry_counts[start:end])
            entry_indices = concat_ranges(
                entry_starts[start:end], entry_counts[start:end]
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[probe_indices] ^ fingerprints[entry_indices]).view(
                        np.uint64
                    )
                )
                <= max_distance
            )
            roots = _union_components(
                roots,
                node_ids[probe_indices[is_match]],
                node_ids[entry_indices[is_match]],
            )
        has_neighbour = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {
                "link": unique_fingerprints[roots[has_neighbour]],
                "item": unique_fingerprints[has_neighbour],
            }
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
