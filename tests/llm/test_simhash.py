import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from hazegrid.llm import queries
from hazegrid.llm.golay import bit_patterns, blocking_keys, nearby_codewords
from hazegrid.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    collect_row_counts,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_close_pairs(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_words_within_two_bits_share_a_codeword():
    words = np.arange(2048) | 0b101 << 15  # Covers each syndrome exactly once
    codewords = nearby_codewords(words)
    assert Counter(len(set(row)) for row in codewords.tolist()) == {
        1: 1 + 23 + 253,
        6: 1771,
    }
    for error_mask in bit_patterns(23, 2):
        assert (
            (codewords[:, :, None] == nearby_codewords(words ^ error_mask)[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize("distance", [2, 3])
def test_close_fingerprints_share_a_blocking_key(distance):
    neighbours = (
        np.array(bit_patterns(64, distance), np.uint64) ^ np.uint64(0xF00DFACE12345678)
    ).view(np.int64)
    fingerprints, keys = blocking_keys(neighbours, distance)
    assert set(fingerprints[np.isin(keys, keys[fingerprints == neighbours[0]])]) == set(
        neighbours
    )


@pytest.mark.parametrize(
    "distance, crowd", [(2, 16), (2, 1), (2, 10_000), (1, 2), (3, 4), (4, 4), (0, 1)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, crowd):
    rng = random.Random(distance)
    clusters = [
        (rng.getrandbits(64), rng.sample(range(64), n_noisy_bits))
        for n_noisy_bits in (6, 14, 30, 64)
    ]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 5))))
        - 2**63
        for centre, noisy_bits in clusters * 120
    }
    nodes = spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)}))
    edges = {tuple(row) for row in link_fingerprints(nodes, distance, crowd).collect()}
    expected = find_close_pairs(fingerprints, distance)
    assert edges <= set(expected) and reference_components(
        fingerprints, edges
    ) == reference_components(fingerprints, expected)


def test_clusters_match_brute_force_on_corpus_and_edge_cases(
    spark, small_dir, tmp_path
):
    corpus_rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"]) for row in corpus_rows]
    rows += [*EDGE_CASE_ROWS, (910, "One"), (911, "one  TWO"), (912, "a b c d")]
    rows += [
        (1000 + n, f"{random_text(1, 500)} {random_text(n, 6)}") for n in range(150)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fp for _, fp in fingerprints}
    clusters = reference_components(distinct, find_close_pairs(distinct, 2))
    assert max(map(len, clusters.values())) > 16
    member_ids = {
        fp: [
            doc_id
            for doc_id, other in fingerprints
            if other in clusters[fp] and doc_id is not None
        ]
        for fp in distinct
    }
    assert collect_row_counts(
        queries.near_duplicates(spark, str(tmp_path)), "*"
    ) == Counter(
        (doc_id, f"{fp:016x}", min(member_ids[fp], default=None))
        for doc_id, fp in fingerprints
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, random_text(5, 30)),
            (7, EDGE_CASE_ROWS[-1][1] + " more"),
            (None, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        zip([900, None, None, 904, 905, 905, -907, 7])
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
