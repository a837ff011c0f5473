import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazegrid.llm import queries, tokens
from hazegrid.llm.packing import OpenBins, assemble_sequences, pack_documents
from hazegrid.llm.tokens import BatchEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    collect_row_counts,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

FRAGMENTS = [
    *" \n\t\r.,!?;:'s1aZéà\u00a0\u0085\u2028\u3000漢😀\x00\x1c",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    encoder = BatchEncoder(tokenizer.to_str())

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_same_ids(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_ids()


def test_token_ids_match_reference_across_cache_misses_hits_and_evictions(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 50_000)
    tokenizer = Tokenizer.from_file(queries.byte_bpe_file())
    encoder = BatchEncoder(tokenizer.to_str())
    for start in range(0, 0x800, 100):
        texts = [
            f"{char}the in{char}ing {char}{char}, and{char}\n"
            for char in map(chr, range(start, start + 200))
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packing_matches_naive_best_fit(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    fill_levels = []
    used_by_bin = Counter()
    for length in lengths:
        expected = max((fill for fill in fill_levels if fill + length <= 20), default=0)
        if expected:
            fill_levels.remove(expected)
        if expected + length < 20:
            if len(fill_levels) == max_open_bins:
                fill_levels.remove(max(fill_levels))
            fill_levels.append(expected + length)
        bin_id, offset = bins.place(length)
        assert offset == expected == used_by_bin[bin_id]
        assert bins.n_open == len(fill_levels) <= max_open_bins
        used_by_bin[bin_id] += length


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_edge_case_rows_are_split_and_packed_without_loss(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 63),
        (2, " a" * 64),
        *((n, random_text(n, n)) for n in range(3, 60)),
    ]
    tokenizer = Tokenizer.from_file(queries.byte_bpe_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for piece, piece_ids in enumerate(
            np.split(ids, range((len(ids) - 1) % 64 + 1, len(ids), 64))
        ):
            expected[
                doc_id,
                piece,
                start,
                len(piece_ids),
                zlib.crc32(piece_ids),
                piece_ids.tobytes(),
            ] += 1
            start += len(piece_ids)

    docs = make_documents(spark, rows)
    options = {"capacity": 64, "open_bins": 4, "docs_per_shard": 25}
    packed_df = pack_documents(docs, queries.byte_bpe_file(), **options).cache()
    assert (
        collect_row_counts(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32", "ids"
        )
        == expected
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == assert_gapless(pieces, 64)
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )

    manifest_df = pack_documents(
        docs.repartition(2), queries.byte_bpe_file(), with_ids=False, **options
    )
    assert collect_row_counts(manifest_df, *manifest_df.columns) == collect_row_counts(
        packed_df, *manifest_df.columns
    )
    packed_df.unpersist()
    assert pack_documents(make_documents(spark, []), queries.byte_bpe_file()).isEmpty()


def test_sequence_count_is_near_optimal(spark, medium_dir):
    sequence_lengths = assert_gapless(
        queries.packed_chunks(spark, medium_dir).collect(), 2048
    )
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1


def test_long_documents_are_distributed_across_partitions(spark, byte_vocabulary):
    docs = make_documents(
        spark, [(doc_id, random_text(doc_id, 5_000)) for doc_id in range(3)]
    )
    unsharded_df, sharded_df = (
        pack_documents(docs, byte_vocabulary, 128, bytes_per_shard=size)
        for size in (10**6, 25_000)
    )
    assert unsharded_df.selectExpr("spark_partition_id()", "sequence_id").toArrow()[
        0
    ].unique().to_pylist() == [0]
    assert (
        len(
            sharded_df.selectExpr("spark_partition_id()", "sequence_id")
            .toArrow()[0]
            .unique()
        )
        == 4
    )
    piece_columns = "doc_id", "piece", "start", "length", "ids_crc32"
    assert collect_row_counts(sharded_df, *piece_columns) == collect_row_counts(
        unsharded_df, *piece_columns
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_row_counts(sharded_df, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 128
        sequence_lengths[sequence_id] += length
