"""Corpus-wide n-gram counts for every token, without exploding to one row per token or holding a model in memory.

The corpus is split into blocks of about a million tokens. Each block sends its distinct n-grams, as sorted hashes with
counts, to reducers that each own a hash range, and receives the corpus-wide totals in the same order. Even the most
frequent word is therefore sent once per block, and each row is a compressed array of thousands of n-grams. If the
block count exceeds a reducer's fan-in, counts are aggregated up a tree of such exchanges and the totals sent back down.

Words are identified by 64-bit hashes and longer n-grams by 56-bit hashes: with 10^13 distinct n-grams, one in 7,000
would collide and share its count with another.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from hazegrid.llm.batches import (
    GOLDEN_RATIO,
    split_ascii_words,
    lengths_to_offsets,
    text_batch_slices,
)
from hazegrid.llm.columns import sanitized_text
from hazegrid.session import register_pickle_by_value

# Document roles. RETAINED and TUNING documents are counted separately; all roles are scored.
RETAINED, TUNING, UNCOUNTED = range(3)

_END_OF_TEXT = b"\n"  # Whitespace, so it cannot collide with a word
_LONG_GRAM_MASK = np.uint64(0xFFFFFFFFFFFFFF00)
_ROUTING_FIELDS = {"n": pa.int32(), "shard": pa.int64(), "sender": pa.int64()}
_REQUEST_SCHEMA = pa.schema(
    {
        **_ROUTING_FIELDS,
        "keys": pa.binary(),
        "retained": pa.binary(),
        "tuning": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        **_ROUTING_FIELDS,
        "retained": pa.binary(),
        "tuning": pa.binary(),
        "n_distinct": pa.int64(),
    }
)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def _encode_token_block(texts: pa.Array) -> dict:
    """Dictionary-encode texts against a block-local vocabulary of word hashes, sorted by descending frequency."""
    words, n_words = split_ascii_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = [*encoded.dictionary.to_numpy(zero_copy_only=False), _END_OF_TEXT]
    tokens = np.insert(
        encoded.indices.to_numpy(), np.cumsum(n_words), len(vocabulary) - 1
    )
    by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
    return {
        "n_docs": len(texts),
        "n_tokens": len(tokens),
        "lengths": pack(n_words + 1),
        "vocabulary": np.fromiter(map(xxh3_64_intdigest, vocabulary), "<u8")[
            by_frequency
        ].tobytes(),
        "tokens": pack(np.argsort(by_frequency)[tokens]),
    }


def build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Group whole documents with the same `role` into blocks of about `block_bytes` of text.

    Materialise the result to keep the block ids (`sender`) stable.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role in (RETAINED, TUNING, UNCOUNTED):
                role_docs = batch.filter(batch["role"].to_numpy() == role)
                for rows in text_batch_slices(role_docs["text"], block_bytes):
                    block = pa.RecordBatch.from_pylist(
                        [{"role": role, **_encode_token_block(role_docs["text"][rows])}]
                    )
                    yield block.append_column(
                        "doc_ids",
                        pa.ListArray.from_arrays(
                            [rows.start, rows.stop], role_docs["doc_id"]
                        ),
                    )

    register_pickle_by_value()
    texts = docs.select("doc_id", sanitized_text().alias("text"), "role")
    base_schema = "role long, n_docs long, n_tokens long, lengths binary, vocabulary binary, tokens binary"
    blocks = texts.mapInArrow(
        encode_blocks, f"{base_schema}, doc_ids array<{texts.dtypes[0][1]}>"
    )
    return blocks.withColumn("sender", monotonically_increasing_id())


def _ngram_keys(block: dict, order: int) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each token, for n from 1 to `order`. Texts are padded with start markers."""
    word_hashes = np.frombuffer(block["vocabulary"], "<u8")[
        unpack(block["tokens"]).view(np.int64)
    ]
    text_starts = lengths_to_offsets(unpack(block["lengths"]))[:-1]
    ngram_hashes = word_hashes
    yield ngram_hashes
    for _ in range(1, order):
        history = np.roll(ngram_hashes, 1)
        history[text_starts] = 1
        history *= GOLDEN_RATIO
        ngram_hashes = (history ^ (history >> np.uint64(29))) + word_hashes
        yield ngram_hashes & _LONG_GRAM_MASK


def _build_shard_requests(
    n: int, sender: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Partition sorted keys and their retained and tuning counts into one request per non-empty hash range."""
    shards = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    boundaries = [
        0,
        *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(),
        len(keys),
    ]
    rows = [
        {
            "n": n,
            "shard": int(shards[start]),
            "sender": sender,
            "keys": pack(np.diff(keys[start:stop], prepend=np.uint64(0))),
            "retained": pack(counts[RETAINED, start:stop]),
            "tuning": pack(counts[TUNING, start:stop]),
        }
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    return pa.Table.from_pylist(rows, _REQUEST_SCHEMA)


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    """Decompress and concatenate request or response counts into two rows: retained and tuning."""
    columns = (rows[name].to_pylist() for name in ("retained", "tuning"))
    return np.array(
        [np.concatenate([unpack(packed) for packed in column]) for column in columns]
    ).view(np.int64)


class _MergedRequests:
    """The requests received by one reducer, with counts summed by key."""

    def __init__(self, requests: pa.Table):
        self.addresses = requests.select(list(_ROUTING_FIELDS)).to_pylist()
        request_keys = [
            np.cumsum(unpack(packed)) for packed in requests["keys"].to_pylist()
        ]
        self.keys, key_indices = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self.places = np.split(
            key_indices, np.cumsum([len(keys) for keys in request_keys])[:-1]
        )
        self.sums = np.array(
            [np.bincount(key_indices, row) for row in _unpack_counts(requests)]
        ).astype(np.int64)

    def answer(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        """Build one response per sender with the totals for its keys. Only the first carries the distinct key count."""
        rows = [
            {
                **address,
                "retained": pack(totals[RETAINED][indices]),
                "tuning": pack(totals[TUNING][indices]),
                "n_distinct": 0,
            }
            for address, indices in zip(self.addresses, self.places)
        ]
        rows[0]["n_distinct"] = n_distinct
        return pa.Table.from_pylist(rows, _RESPONSE_SCHEMA)


def _tree_levels(
    n_blocks: int, n_tokens: int, fan_in: int, keys_per_reducer: int
) -> list[tuple[int, int]]:
    """Return the sender group and shard counts per level. Shard hash ranges nest, and the top level has one group."""
    levels, n_groups, n_shards = [], n_blocks, 1
    while not levels or n_groups > 1:
        n_groups = max(1, -(-n_groups // fan_in))
        n_shards *= max(1, -(-n_tokens // (n_groups * n_shards * keys_per_reducer)))
        levels.append((n_groups, n_shards))
    return levels


def _exchange(requests: DataFrame, levels: list[tuple[int, int]]) -> DataFrame:
    """Aggregate requests sharded by the first level's hash ranges, and return responses with the global totals."""

    def aggregate_and_respond(rows: pa.Table) -> pa.Table:
        merged = _MergedRequests(rows)
        return merged.answer(merged.sums, np.count_nonzero(merged.sums.any(axis=0)))

    if len(levels) == 1:
        return requests.groupBy("n", "shard").applyInArrow(
            aggregate_and_respond, from_arrow_schema(_RESPONSE_SCHEMA)
        )
    (n_groups, n_shards), (_, n_finer_shards) = levels[:2]

    def aggregate_partial(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        n, _, group = (part.as_py() for part in group_key)
        merged = _MergedRequests(rows)
        return _build_shard_requests(n, group, merged.keys, merged.sums, n_finer_shards)

    def distribute_totals(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(rows).answer(
            _unpack_counts(responses.sort_by("finer")),
            sum(responses["n_distinct"].to_pylist()),
        )

    grouped = requests.withColumn(
        "group", pmod(xxhash64("sender"), lit(n_groups))
    ).groupBy("n", "shard", "group")
    parent_responses = _exchange(
        grouped.applyInArrow(aggregate_partial, from_arrow_schema(_REQUEST_SCHEMA)),
        levels[1:],
    ).selectExpr(
        "* EXCEPT (shard)",
        "shard AS finer",
        f"shard DIV {n_finer_shards // n_shards} AS coarser",
    )
    return grouped.cogroup(
        parent_responses.groupBy("n", "coarser", "sender")
    ).applyInArrow(distribute_totals, from_arrow_schema(_RESPONSE_SCHEMA))


def count_ngrams(
    blocks: DataFrame,
    order: int,
    n_blocks: int,
    n_tokens: int,
    fan_in: int,
    keys_per_reducer: int,
) -> DataFrame:
    """Return the corpus-wide n-gram counts for each block (`sender`), as input to `counts_per_token`.

    Summing `n_distinct` by `n` gives the number of distinct counted n-grams. Each reducer receives requests from about
    `fan_in` senders and holds about `keys_per_reducer` keys, regardless of corpus size.
    """
    levels = _tree_levels(n_blocks, n_tokens, fan_in, keys_per_reducer)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            role_mask = np.array(
                [[block["role"] == RETAINED], [block["role"] == TUNING]]
            )
            for n, ngram_hashes in enumerate(_ngram_keys(block, order), 1):
                keys, counts = np.unique(ngram_hashes, return_counts=True)
                yield from _build_shard_requests(
                    n, block["sender"], keys, role_mask * counts, levels[0][1]
                ).to_batches()

    return _exchange(
        blocks.drop("doc_ids").mapInArrow(
            build_requests, from_arrow_schema(_REQUEST_SCHEMA)
        ),
        levels,
    )


def counts_per_token(
    block: dict, responses: pa.Table, order: int, roles: list[int]
) -> np.ndarray:
    """Return how often the n-gram ending at each token (columns) occurs in documents of `roles`, for each n (rows)."""
    counts = np.empty((order, block["n_tokens"]), np.int64)
    for n, ngram_hashes in enumerate(_ngram_keys(block, order), 1):
        totals = _unpack_counts(
            responses.filter(responses["n"].to_numpy() == n).sort_by("shard")
        )[roles].sum(axis=0)
        counts[n - 1] = totals[np.unique(ngram_hashes, return_inverse=True)[1]]
    return counts
