"""Connected components: group items that are directly or transitively connected by shared links."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    size,
    xxhash64,
)

from jobtide.operators.skew import join_skewed
from jobtide.workspace import materialize

# Number of Arrow batches merged at a time, which bounds memory usage per task.
BATCHES_PER_MERGE = 100
# A task can merge more when it sees more links, so later levels use fewer, larger partitions.
LINKS_PER_TASK = 250_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign the same `component` to items that are directly or transitively connected by a `link`.

    Each component is identified by one of its items. `item` and `link` are strings. Isolated items
    may be omitted from the output.

    Each task merges the connected items in its partition into clusters. Items and links that span
    tasks then connect those clusters, which become the items of the next, smaller level. Links are
    never expanded into pairs, and high-degree links are split across tasks. Path lengths shrink by
    a constant factor per level, so the number of levels is logarithmic.
    """
    levels = []
    partitioned_df = memberships.select("link", "item").repartitionByRange(
        "link", "item"
    )
    while True:
        # Each merge emits an item at most once, so the number of merges bounds the collected set.
        clusters_df = materialize(
            _merge_within_partitions(partitioned_df, seed=len(levels))
            .groupBy("is_item", "name")
            .agg(collect_set("cluster").alias("clusters"))
        )
        levels.append(
            clusters_df.filter("is_item").selectExpr(
                "name as item", "array_min(clusters) as component"
            )
        )
        shared_df = clusters_df.filter(size("clusters") > 1)
        num_partitions = math.ceil(shared_df.count() / LINKS_PER_TASK)
        if num_partitions == 0:
            break
        link = concat(col("is_item").cast("int").cast("string"), "name")
        partitioned_df = shared_df.select(
            link.alias("link"), explode("clusters").alias("item")
        ).repartition(num_partitions, "link")

    labels_df = levels.pop()
    for level_df in reversed(levels):
        parent_labels_df = labels_df.selectExpr(
            "item as component", "component as merged"
        )
        joined_df = join_skewed(
            level_df, parent_labels_df, ["component"], ["item"], "left"
        )
        labels_df = materialize(
            joined_df.select("item", coalesce("merged", "component").alias("component"))
        )
    return labels_df


def _merge_within_partitions(memberships: DataFrame, seed: int) -> DataFrame:
    """Cluster items within each partition, returning `is_item`, `name` and `cluster` (a random member item)."""

    # Nested functions are serialized with the task, so executors do not need the package installed.
    def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        roots = np.arange(num_nodes)
        while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
            np.minimum.at(
                roots,
                np.maximum(src_roots, dst_roots),
                np.minimum(src_roots, dst_roots),
            )
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
        return roots

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (batch for batch in batches if len(batch)), BATCHES_PER_MERGE
        ):
            links, items, hashes = (
                column.combine_chunks()
                for column in pa.Table.from_batches(chunk).columns
            )
            unique_items = items.take(pc.sort_indices(hashes)).unique()
            node_ids = pc.index_in(items, unique_items).to_numpy()
            edge_rows = np.flatnonzero(
                pc.equal(links[:-1], links[1:]).to_numpy(zero_copy_only=False)
            )
            roots = find_roots(
                len(unique_items), node_ids[edge_rows], node_ids[edge_rows + 1]
            )

            # Rows are sorted by link, so only the first and last links can span multiple chunks.
            boundary_rows = np.array([0, len(links) - 1])
            linked_ids = np.unique(
                node_ids[np.concatenate([edge_rows, edge_rows + 1, boundary_rows])]
            )
            yield pa.record_batch(
                {
                    "is_item": np.repeat(
                        [True, False], [len(linked_ids), len(boundary_rows)]
                    ),
                    "name": pa.concat_arrays(
                        [unique_items.take(linked_ids), links.take(boundary_rows)]
                    ),
                    "cluster": unique_items.take(
                        roots[np.concatenate([linked_ids, node_ids[boundary_rows]])]
                    ),
                }
            )

    # A total order keeps the clusters deterministic when a task is retried after executor loss.
    return (
        memberships.sortWithinPartitions("link", "item")
        .select("link", "item", xxhash64("item", lit(seed)).alias("lot"))
        .mapInArrow(merge_batches, "is_item boolean, name string, cluster string")
    )
