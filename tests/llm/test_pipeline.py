"""Test the corpus pipeline on a synthetic corpus."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from hazegrid.storage import save
from tests.llm.corpus import make_documents, random_text, collect_row_counts, table

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

BENCHMARK_ITEM = random_text(77, 40, "abcdefg")
CLEAN_ROWS = [
    *(
        (n, random_text(n, 200, letters), lang)
        for n, (lang, letters) in enumerate([("x", "abcdefg"), ("y", "tuvwxyz")] * 9)
    ),
    (None, random_text(50, 99, "abcdefg"), None),
    (3, random_text(51, 99, "abcdefg"), "x"),
    (20, random_text(0, 80_000, "tuvwxyz"), "y"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(30, None, "x"), (31, "", None), (32, "12 345", "y")],
    "exact_dedup": [CLEAN_ROWS[2], (40, CLEAN_ROWS[0][1].replace(" ", "\n "), "x")],
    "simhash_near_dedup": [
        (50, CLEAN_ROWS[-1][1] + " tuv", "y"),
        (51, CLEAN_ROWS[1][1].upper(), "y"),
    ],
    "benchmark_decontamination": [
        (60, f"{random_text(60, 99, 'abcdefg')} {BENCHMARK_ITEM}", "x")
    ],
}


def inputs(spark, data_dir, rows):
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return save(make_documents(spark, rows), f"{data_dir}/documents.parquet")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    remaining = Counter(
        CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]
    )
    docs = input_df = inputs(spark, tmp_path, list(remaining.elements()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        remaining -= Counter(DROPPED_ROWS_BY_STAGE[name])
        assert (
            docs.schema == input_df.schema
            and collect_row_counts(docs, "doc_id", "text", "lang") == remaining
        ), name
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_row_counts(packed_df.filter("piece = 0"), "doc_id") == Counter(
        row[:1] for row in CLEAN_ROWS
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
