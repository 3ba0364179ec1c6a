import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from jobtide.llm import queries
from jobtide.llm.hamming import hamming_components
from jobtide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from jobtide.operators.bounded import create_local_df
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * ((hashes >> np.uint64(bit)) % 2).sum() > len(hashes)
    )


def cluster_brute_force(fingerprints: set[int], max_distance: int) -> set[frozenset]:
    clusters = []
    for value in fingerprints:
        neighbors = [
            cluster
            for cluster in clusters
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance
                for other in cluster
            )
        ]
        clusters = [cluster for cluster in clusters if cluster not in neighbors] + [
            frozenset({value}.union(*neighbors))
        ]
    return set(clusters)


def compute_expected_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    component_ids = {}
    for cluster in cluster_brute_force({value for _, value in fingerprints}, 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in cluster and doc_id is not None
        ]
        component_ids |= dict.fromkeys(cluster, min(ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]


@pytest.mark.parametrize(
    "distance, segments, block_rows",
    [(4, 2, 1000), (4, 3, 8), (4, None, 8), (3, 6, 1000)],
)
def test_components_match_brute_force_across_segments_and_block_sizes(
    spark, many_tasks, distance, segments, block_rows
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(value - 2**63)
    fingerprints |= {rng.getrandbits(20) for _ in range(150)}

    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    rows = hamming_components(fingerprints_df, distance, segments, block_rows).collect()
    actual = {
        frozenset(row.fingerprint for row in rows if row.component == component)
        for component in {row[1] for row in rows}
    }
    assert actual == {
        cluster
        for cluster in cluster_brute_force(fingerprints, distance)
        if len(cluster) > 1
    }


def test_edge_case_clusters_match_brute_force(spark):
    rows = find_near_duplicate_groups(
        documents(spark, make_edge_case_documents())
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == Counter(compute_expected_clusters(make_edge_case_documents()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark,
        [*make_edge_case_documents(), (0, generate_text(5, 40_000) + " and more")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [-9, 0, 1, 4, 6, 7, 7, None, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in compute_expected_clusters(rows)
    )
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == expected
