"""Sequence packing of tokenised documents using first-fit decreasing (Johnson, 1974) on independent random groups.

A random group has the same length distribution as the corpus, so packing is almost as tight as with a global sort.
The overhead is at most about one sequence per group.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from hazegrid.llm.batches import (
    from_flat_bytes,
    lengths_to_offsets,
    ranges,
    text_batch_slices,
)
from hazegrid.llm.columns import sanitized_text
from hazegrid.llm.tokens import ID_TYPE
from hazegrid.llm.word_ends import create_encoder
from hazegrid.session import register_pickle_by_value
from hazegrid.storage import snapshot

_BATCH_BYTES = 1 << 21


class TournamentTree:
    """A binary tree whose leaves hold the free space of `n_bins` bins. Each parent holds the max of its children."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (n_bins - 1).bit_length()
        self._free = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space, and return the bin index and the item's offset."""
        free, node = self._free, 1
        if length > free[node]:
            raise ValueError(f"No bin has room for {length}.")
        while node < self._first_leaf:
            node = 2 * node + (free[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= length
        while (node := node // 2) and (
            max_free := max(free[2 * node], free[2 * node + 1])
        ) != free[node]:
            free[node] = max_free
        return placement


def _tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into chunks of `capacity` tokens plus any remainder."""
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for texts in (
            batch[span]
            for batch in batches
            for span in text_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            encoder = encoder or create_encoder(tokenizer_json)
            ids, offsets = encoder.encode(texts["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), n_chunks)
            starts = ranges(0, n_chunks) * capacity
            chunk_lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": from_flat_bytes(
                        ids, lengths_to_offsets(chunk_lengths) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    chunks = texts.mapInArrow(
        chunk_batches,
        f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary",
    )
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def pack_first_fit(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    eos_id: int = 2,
    group_pieces: int = 16_384,
    seed: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Assign each document chunk a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    A document consists of its token ids followed by `eos_id`, `doc_tokens` in total. Only documents longer than
    `capacity` are split, into full chunks plus a remainder. `start` is the chunk's token offset in the document, `ids`
    holds its token ids as little-endian 32-bit integers, and `ids_crc32` is their checksum. If `with_ids` is false,
    the token ids are neither stored nor shuffled.

    Chunks are assigned to groups of about `group_pieces` by hashing `seed` and their input position, so very long
    texts and heavily duplicated rows do not cause skew. Packing is deterministic for the same input and partitioning,
    even if tasks are retried. Chunks of equal length are placed in input order. A null or empty text yields one
    single-token chunk, and every row is packed, including those with a null or duplicate `doc_id`.
    """
    if min(capacity, group_pieces) < 1:
        raise ValueError("capacity and group_pieces must be positive.")
    register_pickle_by_value()
    observation = Observation()
    numbered = _tokenize_and_chunk(docs, tokenizer_file, capacity, eos_id).withColumn(
        "serial", monotonically_increasing_id()
    )
    chunks = snapshot(
        (numbered if with_ids else numbered.drop("ids")).observe(
            observation, count("*").alias("n_pieces")
        ),
        "pieces",
    )
    n_groups = max(1, -(-observation.get["n_pieces"] // group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("serial", "ascending")])
        bins = TournamentTree(len(group), capacity)
        bin_indices, offsets = np.array(
            [bins.place(length) for length in group["length"].to_pylist()]
        ).T
        sequence_ids = bin_indices * n_groups + group["group"].to_numpy()
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    chunks_with_group = chunks.drop("ids").withColumn(
        "group", pmod(xxhash64(lit(seed), "serial"), lit(n_groups))
    )
    schema = (
        chunks_with_group.schema.toNullable()
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = chunks_with_group.groupBy("group").applyInArrow(pack_group, schema)
    return (
        packed.join(chunks.select("serial", "ids"), "serial") if with_ids else packed
    ).drop("serial", "group")


def sequence_padding(packed: DataFrame, capacity: int = 4096) -> DataFrame:
    """Return each sequence's `length` and its `padding` up to `capacity`. Power-of-two lengths need no padding."""
    lengths = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    return lengths.selectExpr(
        "*", f"if(bit_count(length) = 1, 0, {capacity} - length) AS padding"
    )
