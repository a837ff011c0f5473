"""Pack tokenised documents into training sequences with bounded-space best fit (Csirik and Johnson, 2001)."""

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hazegrid.llm.batches import (
    from_flat_bytes,
    configure_arrow_batch_size,
    lengths_to_offsets,
    one_allocator,
    ranges,
    releasing,
    text_batch_slices,
)
from hazegrid.llm.columns import sanitized_text
from hazegrid.llm.tokens import ID_TYPE, BatchEncoder
from hazegrid.session import register_pickle_by_value

_BATCH_BYTES = 3 << 20  # A small Arrow batch fits in a single slice


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Best-fit bin packer with at most `limit` open bins. Bit f of a bitset is set while any has f free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.n_open = self.n_used = 0
        self._free_spaces = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the fullest bin it fits in, and return the bin id and the item's offset.

        If it fits in none, open a new bin, closing the fullest one if the limit would be exceeded. Full bins don't
        count as open.
        """
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.n_used
            self.n_used += 1
        if remaining := free_space - length:
            if self.n_open == self.limit:
                self._take(_lowest_set_bit(self._free_spaces))
            self._by_free_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenise each text, append `eos_token_id`, and split it into chunks of `capacity` tokens.

    Only a document's first chunk can be shorter. `start` is the chunk's token offset in the document. `ids` holds the
    chunk's token ids as little-endian 32-bit integers, and `ids_crc32` is their checksum.
    """
    register_pickle_by_value()
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    @releasing
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for texts in (
            batch[rows]
            for batch in batches
            for rows in text_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            encoder = encoder or BatchEncoder(tokenizer_json)
            with one_allocator():
                ids, offsets = encoder.encode(texts["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(texts)), n_chunks)
            chunk_index = ranges(0, n_chunks)
            end = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": from_flat_bytes(
                        ids, lengths_to_offsets(length) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = configure_arrow_batch_size(docs).select(
        "doc_id", sanitized_text().alias("text")
    )
    chunks = texts.mapInArrow(
        chunk_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )
    return chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    open_bins: int = 2048,
    docs_per_shard: int = 16_384,
    with_ids: bool = True,
    bytes_per_shard: int = 64 << 20,
) -> DataFrame:
    """Assign each chunk from `tokenize_and_chunk` a `sequence_id` and an `offset`, packed contiguously from 0.

    Chunks are hash-partitioned into one shard per `docs_per_shard` documents or per `bytes_per_shard` of text,
    whichever gives more shards. This bounds the tokens per shard regardless of document length. Each shard streams
    through a packer with `open_bins` open sequences. Chunks arrive in groups (`wave`) of about `open_bins` documents,
    each sorted longest first so that short chunks fill the gaps left by long ones.

    The result depends only on the input rows, not on partitioning or retries. An empty text yields one single-token
    chunk. Rows with null or duplicate ids are packed too. With `with_ids=False` the assignments are the same, but the
    token ids are neither shuffled nor returned.
    """
    if min(capacity, open_bins, docs_per_shard, bytes_per_shard) < 1:
        raise ValueError(
            "capacity, open_bins, docs_per_shard and bytes_per_shard must be positive."
        )
    n_rows, n_bytes = docs.agg(
        count("*"), F.sum(octet_length(col("text").cast("string")))
    ).first()
    n_docs = max(n_rows, 1)
    n_shards = max(-(-n_docs // docs_per_shard), -(-(n_bytes or 0) // bytes_per_shard))
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_sort_groups = n_shards * -(-n_docs // (n_shards * open_bins))

    @arrow_udf("sequence_id long, offset long")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_shard = bins = None
        for shards, lengths in batches:
            sequence_ids, offsets = np.empty((2, len(shards)), np.int64)
            for row, (shard, length) in enumerate(
                zip(shards.to_pylist(), lengths.to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                bin_id, offsets[row] = bins.place(length)
                sequence_ids[row] = bin_id * n_shards + shard
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    key_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    payload_cols = ["ids"] if with_ids else []
    sorted_chunks = (
        tokenize_and_chunk(docs, tokenizer_file, capacity, eos_token_id)
        .select(
            *key_cols,
            *payload_cols,
            pmod(xxhash64(*key_cols), lit(n_sort_groups)).alias("wave"),
        )
        .withColumn("shard", col("wave") % n_shards)
        .repartitionById(n_partitions, col("shard").cast("int"))
        .sortWithinPartitions("shard", "wave", desc("length"), *key_cols)
    )
    # Only shard ids and lengths leave the JVM. The UDF is order-dependent, so mark it nondeterministic to preserve the sort.
    packed_chunks = sorted_chunks.withColumn(
        "place", assign_sequences.asNondeterministic()("shard", "length")
    )
    return packed_chunks.select(*key_cols, "place.*", *payload_cols)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, its `length`, and the `offsets` at which attention must reset."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
