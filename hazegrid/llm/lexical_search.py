"""Exact BM25 search of a corpus for a set of query items, using integer arithmetic so that ties are deterministic.

A single pass converts each document to a sparse term vector over the query vocabulary. The vectors are materialised
and used to compute corpus statistics. Each task then builds and searches size-bounded FP-trees of its vectors, so only
its top-k documents per item are shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import desc, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from hazegrid.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    batch_slices,
    text_batch_slices,
)
from hazegrid.llm.columns import sanitized_text
from hazegrid.llm.fp_tree import TopKCollector, QueryBatch, build_fp_tree
from hazegrid.operators.ordering import get_top_k_per_group
from hazegrid.session import register_pickle_by_value
from hazegrid.storage import new_scratch_path, save, snapshot, temporary_snapshots

_BATCH_BYTES = 1 << 20
_ENTRIES_PER_TREE = 1 << 19
_ITEM_OVERHEAD_CHARS = 64

# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map every other byte to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens in `texts` and the number of tokens in each text."""
    data, offsets = to_flat_bytes(texts)
    translated = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(
            from_flat_bytes(translated, offsets).view(pa.large_string())
        )
    )
    tokens = token_lists.flatten()
    lengths = np.diff(token_lists.offsets.to_numpy())
    is_blank = (
        pc.binary_length(tokens.take(lengths_to_offsets(lengths)[:-1])).to_numpy() == 0
    )  # blank text yields [""]
    return (
        tokens.filter(pc.not_equal(tokens, "")) if is_blank.any() else tokens
    ), lengths - is_blank


def _count_vocabulary_terms(
    tokens: pa.Array, lengths: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Count the vocabulary terms in each text, returning parallel arrays of text index, term index and count."""
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    pair_keys = np.repeat(np.arange(len(lengths)) * len(vocabulary), lengths) + term_ids
    unique_keys, counts = np.unique(pair_keys[term_ids >= 0], return_counts=True)
    return *np.divmod(unique_keys, len(vocabulary)), counts


def _build_term_vectors(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each document's `length` in tokens, the vocabulary `terms` it contains, and their `counts`."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in text_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            tokens, lengths = _tokenize(chunk["text"])
            doc_indices, *terms_and_counts = _count_vocabulary_terms(
                tokens, lengths, vocabulary.value
            )
            offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(chunk)))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in terms_and_counts
            )
            yield pa.record_batch(
                [chunk["doc_id"], lengths.astype(np.int64), *list_arrays], schema.names
            )

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    schema = texts.selectExpr(
        "doc_id", "0L AS length", "array(0) AS terms", "array(0) AS counts"
    ).schema.toNullable()
    return texts.mapInArrow(vectorize, schema)


def _search_trees(
    vectors: DataFrame, query_broadcast: Broadcast, k: int, k1_tenths: int
) -> DataFrame:
    """Return the top `k` documents per `item` within each partition."""
    schema = vectors.selectExpr(
        "0L AS item", "doc_id", "0L AS score"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency_rank, queries, item_keys = query_broadcast.value
        collector = TopKCollector(queries, len(frequency_rank), k, k1_tenths)
        for batch in batches:
            sizes = pc.list_value_length(batch["terms"]).to_numpy()
            for batch_slice in batch_slices(sizes, _ENTRIES_PER_TREE):
                doc_ids, norms = (
                    batch[name][batch_slice].to_pylist() for name in ("doc_id", "norm")
                )
                term_ids, counts = (
                    batch[name][batch_slice].flatten().to_numpy()
                    for name in ("terms", "counts")
                )
                collector.search(
                    build_fp_tree(
                        doc_ids,
                        norms,
                        lengths_to_offsets(sizes[batch_slice]),
                        frequency_rank[term_ids],
                        counts,
                    )
                )
        rows = [{**row, "item": item_keys[row["item"]]} for row in collector.rows()]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return vectors.mapInArrow(search_partition, schema)


def _search_block(
    docs: DataFrame, items: list[Row], k: int, k1_tenths: int, b_percent: int
) -> DataFrame | None:
    """Return the materialised ranking for one block of items, or None if the items contain no terms."""
    sc = docs.sparkSession.sparkContext
    item_tokens, item_lengths = _tokenize(
        pa.array([item.text for item in items], pa.large_string())
    )
    vocabulary = item_tokens.unique()
    if not len(vocabulary):
        return None

    vocabulary_broadcast = sc.broadcast(vocabulary)
    corpus_stats = Observation()
    metrics = expr("count_if(length > 0) AS n_docs"), expr(
        "coalesce(sum(length), 0) AS n_terms"
    )
    observed_vectors = _build_term_vectors(docs, vocabulary_broadcast).observe(
        corpus_stats, *metrics
    )
    vectors = snapshot(observed_vectors.where("size(terms) > 0"), "term-vectors")
    n_docs = corpus_stats.get["n_docs"]
    n_terms = corpus_stats.get["n_terms"]

    docs_per_term = (
        vectors.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[docs_per_term["term"].to_numpy()] = docs_per_term["count"].to_numpy()
    frequency_rank = np.argsort(np.argsort(-doc_freqs, kind="stable"))
    idf = np.array(
        [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
            for freq in doc_freqs.tolist()
        ]
    )

    item_indices, term_ids, counts = _count_vocabulary_terms(
        item_tokens, item_lengths, vocabulary
    )
    queries = QueryBatch.of(
        item_indices, frequency_rank[term_ids], idf[term_ids] * counts
    )
    query_broadcast = sc.broadcast(
        (frequency_rank, queries, [item.item for item in items])
    )
    norm_expr = f"{100 - b_percent} + {b_percent * n_docs}BD * length div {max(n_terms, 1)} AS norm"
    candidates = _search_trees(
        vectors.selectExpr("doc_id", norm_expr, "terms", "counts"),
        query_broadcast,
        k,
        k1_tenths,
    )
    ranking = snapshot(
        get_top_k_per_group(candidates, ["item"], [desc("score"), "doc_id"], k, "rank"),
        "ranking",
    )
    for broadcast in (vocabulary_broadcast, query_broadcast):
        broadcast.destroy()
    return ranking


def _batch_items(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield items in blocks of up to `block_chars` characters. An oversized item gets its own block."""
    block, block_size = [], 0
    for item in items.toLocalIterator():
        item_size = len(item.text) + _ITEM_OVERHEAD_CHARS
        if block and block_size + item_size > block_chars:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += item_size
    yield block


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return the top `k` documents with a positive BM25 score for each row of `items` (`item_id`, `text`).

    Tokens are sequences of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased. Let N be the number
    of documents with at least one token, L the total token count, n a document's token count, df and tf the document
    and term frequencies, k1 = `k1_tenths` and b = `b_percent`. Then:

        idf   = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        norm  = 100 - b + (b * n * N) div L
        score = sum of idf * ((10^9 * tf) div (1000 * tf + k1 * norm)) over the item's tokens, including repeats

    `rank` starts at 1, and ties are broken by ascending `doc_id`, nulls first. Every row is treated as a separate
    document or item, even if its id is null or duplicated. Documents and items with null or empty text never match.
    Items are broadcast one block of `block_chars` characters at a time. Each block requires one corpus scan, and the
    block size does not affect the result.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be positive, k1_tenths not negative, and b_percent between 0 and 100."
        )
    spark = docs.sparkSession
    register_pickle_by_value()
    empty_ranking = docs.selectExpr(
        "0L AS item", "doc_id", "0L AS score", "0 AS rank"
    ).limit(0)
    with temporary_snapshots(spark):
        item_key = monotonically_increasing_id().alias("item")
        keyed_items = snapshot(
            items.select(item_key, "item_id", sanitized_text().alias("text")), "items"
        )
        blocks = _batch_items(keyed_items.select("item", "text"), block_chars)
        rankings = (
            _search_block(docs, block, k, k1_tenths, b_percent) for block in blocks
        )
        ranked = reduce(
            DataFrame.unionByName,
            (ranking for ranking in rankings if ranking is not None),
            empty_ranking,
        )
        result = ranked.join(keyed_items, "item").select(
            "item_id", "rank", "doc_id", "score"
        )
        return save(result, new_scratch_path(spark, "ranked-documents"))
