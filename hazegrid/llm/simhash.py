"""Near-duplicate clustering with SimHash (Charikar, 2002), blocked on Golay-code keys and verified by Hamming distance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)
from xxhash import xxh64_intdigest

from hazegrid.llm.batches import (
    split_ascii_words,
    to_flat_bytes,
    configure_arrow_batch_size,
    lengths_to_offsets,
    ranges,
    releasing,
    text_batch_slices,
)
from hazegrid.llm.columns import sanitized_text
from hazegrid.llm.golay import bit_patterns, blocking_keys
from hazegrid.llm.selection import deduplicate_by_group, text_hash
from hazegrid.operators.components import find_connected_components
from hazegrid.operators.salting import (
    join_salted_groups,
    explode_salts,
    salt_bit,
    collect_salt_mask,
    with_group_aggregates,
)
from hazegrid.session import register_pickle_by_value
from hazegrid.storage import new_scratch_path, save, snapshot, temporary_snapshots

_SEED = 42
_BATCH_BYTES = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the shingle count of each text."""
    words, n_words = split_ascii_words(texts)
    word_bytes, word_starts = to_flat_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, n_shingles)] - 1
    data = word_bytes.tobytes()
    hashes = [
        xxh64_intdigest(data[start:end], _SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, "<u8"), n_shingles


def _majority_bits(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes. Counting by byte takes 8 passes instead of 64."""
    bin_offsets = np.repeat(np.arange(len(n_shingles)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(n_shingles) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the `text` column as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. Every shingle contributes its XXH64 hash, including
    duplicates. A text shorter than `shingle_words` is a single shingle, and a text with no words has fingerprint 0.
    Tied bits are set to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    register_pickle_by_value()

    @arrow_udf("long")
    @releasing
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = (
                _majority_bits(*_shingle_hashes(texts[batch_slice], shingle_words))
                for batch_slice in text_batch_slices(texts, _BATCH_BYTES)
            )
            yield pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return simhash(sanitized_text())


def _candidate_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return fingerprints that share a Golay blocking key, with each bucket's size and mask of varying bits."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(blocking_keys(batch[0].to_numpy(), max_distance)),
                ["fingerprint", "key"],
            )

    register_pickle_by_value()
    keyed = fingerprints.select("fingerprint").mapInArrow(
        releasing(generate_keys), "fingerprint long, key long"
    )
    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    buckets = keyed.groupBy("key").agg(
        count("*").alias("members"), varying_bits, collect_salt_mask("fingerprint")
    )
    salted = keyed.selectExpr("*", f"{salt_bit('fingerprint')} AS salt")
    return salted.join(
        explode_salts(buckets.filter("members > 1")), ["key", "salt"]
    ).drop("salt")


def _verified_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        candidates.selectExpr("key", f"fingerprint AS {side}") for side in "ab"
    )
    return (
        left.join(right, "key")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _midpoint_star_edges(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connectivity as `_verified_pairs`, in time linear in the number of candidates.

    Each fingerprint is expanded into midpoints by flipping up to `max_distance // 2` of the bits that vary in its
    buckets; for an odd distance, one bit is also masked. Fingerprints within `max_distance` share a midpoint, and all
    that share a midpoint are within `max_distance` of each other, so an edge to the smallest is sufficient. The number
    of fingerprints per midpoint is bounded by a constant.
    """

    def explode_varying_masks(max_weight: int) -> Column:
        masks = lit(np.array(bit_patterns(64, max_weight), np.uint64).view(np.int64))
        return explode(
            F.filter(masks, lambda mask: mask.bitwiseAND(col("varying")) == mask)
        )

    midpoints = (
        candidates.groupBy("fingerprint")
        .agg(bit_or("varying").alias("varying"))
        .withColumn("moved", explode_varying_masks(max_distance // 2))
        .withColumn("blank", explode_varying_masks(max_distance % 2))
        .selectExpr(
            "fingerprint AS b", "(fingerprint ^ moved) | blank AS point", "blank"
        )
    )
    return midpoints.select(
        F.min("b").over(Window.partitionBy("point", "blank")).alias("a"), "b"
    ).filter("a != b")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_pairwise_size: int = 16
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct fingerprints within Hamming distance `max_distance`.

    Buckets of up to `max_pairwise_size` members are compared pairwise; larger ones use an exact method that avoids
    the self-join. The connected components do not depend on `max_pairwise_size`.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4.")
    candidates = snapshot(_candidate_buckets(fingerprints, max_distance), "buckets")
    is_large_bucket = col("members") > max_pairwise_size
    pairs = _verified_pairs(candidates.filter(~is_large_bucket), max_distance)
    return pairs.unionByName(
        _midpoint_star_edges(candidates.filter(is_large_bucket), max_distance)
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `fingerprint` and `component_id`, the smallest document id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. Identical fingerprints are deduplicated
    before the join, so texts with no words form one cluster. Duplicate rows get the same result, and `component_id`
    is null only if every id in the cluster is null.
    """
    spark = docs.sparkSession
    with temporary_snapshots(spark):
        hashed = configure_arrow_batch_size(docs).select(
            "doc_id", text_hash(), fingerprint(shingle_words).alias("fingerprint")
        )
        rows = snapshot(
            hashed.withColumn("row", monotonically_increasing_id()), "fingerprints"
        )
        nodes = snapshot(
            rows.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), collect_salt_mask("row")
            ),
            "nodes",
        )
        roots = find_connected_components(
            link_fingerprints(nodes, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        labeled_nodes = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        clusters = with_group_aggregates(
            labeled_nodes,
            ["root"],
            "fingerprint",
            F.min("first_id").alias("component_id"),
        )
        members = join_salted_groups(
            rows, explode_salts(clusters), ["fingerprint"], "row"
        )
        return save(
            members.select(
                "doc_id", "text_hash", "fingerprint", "root", "component_id"
            ),
            new_scratch_path(spark, "near-duplicates"),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per cluster, keeping the row with the smallest id and all its columns."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    return deduplicate_by_group(
        docs, clusters.selectExpr("*", "doc_id <=> component_id AS kept"), "root"
    )
