"""Test first-fit packing against a linear-scan reference, and token IDs against the tokenizer's output."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazegrid.llm import queries, tokens
from hazegrid.llm.first_fit import TournamentTree, pack_first_fit, sequence_padding
from hazegrid.llm.packing import assemble_sequences
from hazegrid.llm.word_ends import WordEndEncoder, create_encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    collect_row_counts,
)


def reference_first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(lengths), []
    for length in lengths:
        bin_idx = next(
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        )
        placements.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += length
    return placements


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=70))
def test_tournament_tree_matches_reference_first_fit(lengths):
    bins = TournamentTree(len(lengths), 20)
    assert [bins.place(length) for length in lengths] == reference_first_fit(
        lengths, 20
    )


def test_word_end_encoder_matches_full_text_tokenization(word_vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    rng = random.Random(3)
    fragments = [
        *"aBsJ'.,!?-09<|>  \n\t\r\x0b\x1c\x00\x85  ̸́̌;ÅİıſẞßΣςǅ漢😀가",
        "'s",
        "'LL",
        "the",
        " The",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "ΟΔΟΣ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(6000)]
    texts += [f"a{chr(code)} {chr(code)}. {chr(code)}b" for code in range(0x600)]
    encoder = create_encoder(Path(word_vocabulary).read_text())
    tokenizer = Tokenizer.from_file(word_vocabulary)
    assert isinstance(encoder, WordEndEncoder)
    for batch in (texts[:3000], [""], [" "], ["plain"], texts[3000:]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("kind", ["word_vocabulary", "byte_vocabulary"])
def test_each_token_is_in_one_piece_and_groups_use_first_fit_decreasing(
    spark, request, kind
):
    rows = [*((n, random_text(n, n % 90)) for n in range(400)), *EDGE_CASE_ROWS]
    vocabulary = request.getfixturevalue(kind)
    packed = pack_first_fit(
        make_documents(spark, rows), vocabulary, capacity=200, group_pieces=500
    )
    pieces = packed.collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 200):
            chunk = ids[start : start + 200]
            expected[
                doc_id, start, len(chunk), zlib.crc32(chunk), len(ids), chunk.tobytes()
            ] += 1
    assert Counter((*piece[:5], bytes(piece.ids)) for piece in pieces) == expected

    n_groups = -(-len(pieces) // 500)
    groups = defaultdict(list)
    for piece in pieces:
        groups[piece.sequence_id % n_groups].append(
            (piece.length, (piece.sequence_id // n_groups, piece.offset))
        )
    assert len(groups) == n_groups > 1
    for members in groups.values():
        lengths = sorted((length for length, _ in members), reverse=True)
        assert sorted(members) == sorted(
            zip(lengths, reference_first_fit(lengths, 200))
        )

    sorted_pieces = sorted(pieces, key=lambda piece: piece.offset)
    for sequence in assemble_sequences(packed).filter("size(offsets) > 1").collect():
        lengths = [
            piece.length
            for piece in sorted_pieces
            if piece.sequence_id == sequence.sequence_id
        ]
        assert [*sequence.offsets, sequence.length] == [
            0,
            *accumulate(lengths),
        ] and sequence.length <= 200


def test_duplicate_rows_are_distributed_across_groups(spark, word_vocabulary):
    packed = pack_first_fit(
        make_documents(spark, [(None, "same")] * 2000),
        word_vocabulary,
        group_pieces=500,
    )
    assert max(collect_row_counts(packed, "sequence_id").values()) < 600


def test_empty_input_returns_no_rows(spark, word_vocabulary):
    assert pack_first_fit(make_documents(spark, []), word_vocabulary).count() == 0


def test_power_of_two_length_needs_no_padding(spark):
    packed = spark.sql(
        "SELECT * FROM VALUES (1, 1000), (1, 24), (2, 1000), (3, 4096) AS pieces(sequence_id, length)"
    )
    assert dict(
        sequence_padding(packed).select("sequence_id", "padding").collect()
    ) == {1: 0, 2: 3096, 3: 0}


def test_sample_corpus_padding_is_under_one_percent(spark, medium_dir, word_vocabulary):
    packed = queries.first_fit_chunks(spark, medium_dir)
    assert packed.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    padding, length = (
        sequence_padding(packed).agg(F.sum("padding"), F.sum("length")).first()
    )
    assert padding < 0.01 * length
