import random
import re
from collections import Counter

import pyarrow.parquet as pq

from hazegrid.llm import queries
from hazegrid.llm.digest_index import DigestIndex, drop_exact_duplicates
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_row_counts,
)
from tests.reading_meter import metered

WHITESPACE_ROWS = [
    (5, "a b"),
    (3, "a \t\r\n b"),
    (None, "a\x0bb"),
    (4, "a b "),
    (6, "A b"),
    (7, "a\u00a0b"),
    (8, LONG_TEXT),
]


def test_edge_case_rows_match_sql(spark, tmp_path):
    make_documents(spark, EDGE_CASE_ROWS + WHITESPACE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    decisions = queries.exact_duplicates(spark, str(tmp_path))
    assert_same_rows(
        decisions.toArrow(), run_sql(queries.EXACT_DUPLICATES_SQL, str(tmp_path))
    )
    assert collect_row_counts(
        decisions.filter("NOT kept"), "doc_id", "keep_id", "group_size"
    ) == Counter([(5, 3, 3), (None, 3, 3), (901, 900, 2), (2**63 - 1, 8, 2)])


def test_keeps_one_row_per_distinct_text(spark):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *WHITESPACE_ROWS,
            (3, "a  b"),
            *((doc_id, "hot") for doc_id in range(1000, 4000)),
        ],
    )
    deduplicated = drop_exact_duplicates(docs, DigestIndex(spark))
    assert deduplicated.columns == docs.columns
    assert (
        "hashpartitioning(cast("
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_row_counts(deduplicated, "doc_id") == Counter(
        zip([900, 902, None, 904, 905, 905, -907, 3, 4, 6, 7, 8, 1000])
    )
    assert drop_exact_duplicates(
        make_documents(spark, []), DigestIndex(spark)
    ).isEmpty()


def test_index_persists_across_sessions_and_add_is_idempotent(spark, tmp_path):
    index_dir = tmp_path / "it's an index"
    DigestIndex(spark, str(index_dir), buckets=4).add(
        make_documents(spark, [(n, f"text {n}") for n in range(100, 200)])
    )
    new_session = spark.newSession()
    index = DigestIndex(new_session, str(index_dir), buckets=9)
    batch = make_documents(new_session, [(1, "text  150"), (3, "new"), (2, "new")])
    for _ in range(2):
        decisions = index.add(batch)
        assert collect_row_counts(decisions, "doc_id", "keep_id", "kept") == Counter(
            [(1, 150, False), (2, 2, True), (3, 2, False)]
        )

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in index_dir.glob("digests/*.parquet")
    ]
    assert (
        len(digests_per_file) == 5
        and sum(map(len, digests_per_file)) == 101
        and all(digests == sorted(digests) for digests in digests_per_file)
    )
    with index.as_table() as table_name:
        plan = (
            index.unseen(decisions.select("digest"), table_name)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_results(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    assert index.compact_into(str(tmp_path / "empty")).buckets == 2
    for start_id in (100, 200):
        index.add(
            make_documents(
                spark, [(n, f"text {n}") for n in range(start_id, start_id + 100)]
            )
        )
    for _ in range(2):
        compacted = index.compact_into(str(tmp_path / "compact"), buckets=3)

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("compact/digests/*.parquet")
    ]
    assert (
        len(digests_per_file) == 3
        and sum(map(len, digests_per_file)) == 200
        and all(digests == sorted(digests) for digests in digests_per_file)
    )
    batch = make_documents(spark, [(1, "text 150"), (2, "text 250"), (3, "new")])
    for target_index in (index, compacted):
        assert collect_row_counts(
            target_index.add(batch), "doc_id", "keep_id"
        ) == Counter([(1, 150), (2, 250), (3, 3)])


def test_incremental_loads_match_dict_reference(spark):
    rng = random.Random(2)
    index = DigestIndex(spark)
    keep_ids = {}
    for _ in range(3):
        rows = [
            (n, "".join(rng.choices("ab \t\n", k=rng.randint(0, 7))))
            for n in rng.sample(range(999), 120)
        ]
        normalized = sorted(
            (doc_id, re.sub(r"\s+", " ", text)) for doc_id, text in rows
        )
        group_sizes = Counter(text for _, text in normalized)
        expected = [
            (n, keep_ids.setdefault(text, n), group_sizes[text], keep_ids[text] == n)
            for n, text in normalized
        ]
        decisions = index.add(make_documents(spark, rows))
        assert collect_row_counts(
            decisions, "doc_id", "keep_id", "group_size", "kept"
        ) == Counter(expected)


def test_add_scans_index_once(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.add(
        spark.range(100_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    )
    index_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("digests/*.parquet")
    )
    with metered(spark) as metrics:
        decisions = index.add(make_documents(spark, [(-1, "text 150"), (-2, "new")]))
    assert collect_row_counts(decisions, "doc_id", "keep_id") == Counter(
        [(-1, 150), (-2, -2)]
    )
    assert metrics["read"] < 1.3 * index_bytes
