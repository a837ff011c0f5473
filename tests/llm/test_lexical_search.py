"""Test lexical search against brute-force scoring of every (item, document) pair. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hazegrid.llm import lexical_search, queries
from hazegrid.llm.batches import lengths_to_offsets
from hazegrid.llm.fp_tree import TopKCollector, QueryBatch, build_fp_tree
from hazegrid.llm.lexical_search import rank_documents
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_row_counts,
    table,
)


def zipf_text(rng: random.Random, n_words: int) -> str:
    words = (f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(n_words))
    return "".join(word + rng.choice([" ", ", ", "_", "\n", "\x7f"]) for word in words)


RNG = random.Random(5)
DOCS = [
    *((n, zipf_text(RNG, RNG.randint(1, 60))) for n in range(300)),
    *((500 - n, "w1 w2 tied") for n in range(30)),
    (None, "w1 w2 tied"),
    (None, "w1 w2 tied"),
    (600, "École école—x"),
    *EDGE_CASE_ROWS,
]
ITEMS = [
    *((n, zipf_text(RNG, RNG.randint(1, 12))) for n in range(25)),
    (30, "tied TIED"),
    (30, "tied TIED"),
    (None, "w3"),
    (31, None),
    (32, ""),
    (33, "?!"),
    (34, "absent"),
    (35, "ÉCOLE"),
    (36, "école"),
    (37, "漢字 😀😀"),
    (38, LONG_TEXT[-300:]),
    (39, EDGE_CASE_ROWS[4][1]),
]


def reference_terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_ranking(k: int, k1: int, b: int) -> Counter:
    doc_tfs = [
        (doc_id, Counter(reference_terms(text)))
        for doc_id, text in DOCS
        if reference_terms(text)
    ]
    doc_freq = Counter(term for _, tf in doc_tfs for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_tfs)

    def bm25_score(terms: list[str], tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * len(doc_tfs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms
            if tf[term]
        )

    ranking = Counter()
    for item_id, text in ITEMS:
        scored = sorted(
            (-bm25_score(reference_terms(text), tf), doc_id is not None, doc_id)
            for doc_id, tf in doc_tfs
        )
        ranking.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        )
    return ranking


def items(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize(
    "k, k1, b, block_chars, entries",
    [(10, 8, 75, 10**6, 10**6), (3, 12, 100, 1500, 90)],
)
def test_rankings_match_brute_force(spark, monkeypatch, k, k1, b, block_chars, entries):
    monkeypatch.setattr(lexical_search, "_ENTRIES_PER_TREE", entries)
    ranked = rank_documents(
        make_documents(spark, DOCS), items(spark, ITEMS), k, k1, b, block_chars
    )
    assert collect_row_counts(
        ranked, "item_id", "rank", "doc_id", "score"
    ) == reference_ranking(k, k1, b)


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([], ITEMS), (DOCS[:5], []), ([(1, None)], ITEMS), (DOCS[:5], [(1, "")])],
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, asked):
    ranked = rank_documents(make_documents(spark, docs), items(spark, asked))
    assert (
        ranked.columns == ["item_id", "rank", "doc_id", "score"] and ranked.count() == 0
    )


def make_tree(vectors: list[dict[int, int]], norms: list[int]):
    terms, counts = np.array(
        [entry for vector in vectors for entry in vector.items()]
    ).T
    return build_fp_tree(
        list(range(len(vectors))),
        norms,
        lengths_to_offsets(np.array(list(map(len, vectors)))),
        terms,
        counts,
    )


def test_documents_share_prefix_paths_for_frequent_terms():
    def to_nested_list(node):
        return (
            [to_nested_list(child) for child in node.children]
            if node.children
            else node.doc_id
        )

    tree = make_tree(
        [{1: 1, 0: 2, 5: 1}, {3: 4}, {0: 7, 1: 1}, {0: 1, 2: 3}, {0: 1, 1: 2}],
        [90, 30, 80, 70, 60],
    )
    assert to_nested_list(tree) == [[[2, 4, 0], 3], 1]
    shared_node = tree.children[0].children[0]
    assert [divmod(entry, 2**32) for entry in shared_node.maxima] == [
        (0, 7),
        (1, 2),
        (5, 1),
    ] and shared_node.norm == 60


def test_search_prunes_subtrees_that_cannot_reach_top_k():
    vectors = [{0: 1, 2: 9}] * 3 + [{1: 1, 2: 1, 3 + n: 1} for n in range(500)]
    collector = TopKCollector(
        QueryBatch.of(np.array([0]), np.array([2]), np.array([1000])),
        503,
        k=3,
        k1_tenths=8,
    )
    collector.search(make_tree(vectors, [100] * 503))
    assert [row["doc_id"] for row in collector.rows()] == [
        0,
        1,
        2,
    ] and collector.n_visited == 6


def test_tree_depth_can_exceed_recursion_limit():
    vectors = [dict.fromkeys(range(n + 1), 1) for n in range(1500)]
    collector = TopKCollector(
        QueryBatch.of(np.array([0]), np.array([1499]), np.array([1000])),
        1500,
        k=3,
        k1_tenths=8,
    )
    collector.search(make_tree(vectors, [100] * 1500))
    assert [row["doc_id"] for row in collector.rows()] == [1499]


def test_sample_corpus_matches_sql(spark, medium_dir):
    expected = run_sql(queries.BENCHMARK_NEIGHBOURS_SQL, medium_dir)
    assert_same_rows(
        queries.benchmark_neighbours(spark, medium_dir).toArrow(), expected
    )
