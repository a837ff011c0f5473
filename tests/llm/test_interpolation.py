import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from hazegrid.llm import queries
from hazegrid.llm.interpolation import score_documents
from hazegrid.llm.ngram_counts import pack, unpack
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def markov_text(seed):
    """Generate synthetic text from a first-order Markov chain."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(rng.randint(1, 120)):
        word = (3 * word + rng.choice([1, 1, 2, rng.randrange(60)])) % 60
        words.append(f"{rng.choice('wW')}{word}")
    return " ".join(words)


ROWS = [(doc_id, markov_text(doc_id)) for doc_id in range(90)]


class ReferenceModel:
    """Reference model that computes maximum-likelihood estimates from in-memory n-gram counts."""

    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.windows(text)
            for n in range(1, order + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count

    def windows(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def estimates(self, ngram, uniform_prob):
        suffixes = [
            ngram[-n:] for n in range(1, self.order + 1) if self.contexts[ngram[-n:-1]]
        ]
        level = (
            self.contexts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
        )
        return (len(suffixes), level), [
            uniform_prob,
            *(self.grams[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes),
        ]


def reference_scores(rows, order):
    train_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id is not None and doc_id % 5
    ]
    full_model = ReferenceModel([text for _, text in train_rows], order)
    retained_model = ReferenceModel(
        [text for doc_id, text in train_rows if doc_id % 3], order
    )
    n_tokens = full_model.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in full_model.grams)
    held_out = defaultdict(list)
    for ngram in (
        ngram
        for doc_id, text in train_rows
        if not doc_id % 3
        for ngram in full_model.windows(text)
    ):
        bucket, estimates = retained_model.estimates(ngram, 1 / (vocab_size + 1))
        held_out[bucket].append(estimates)

    weights = {
        bucket: np.full(bucket[0] + 1, 1 / (bucket[0] + 1)) for bucket in held_out
    }
    log_likelihoods = [-math.inf]
    while len(log_likelihoods) < 2 or log_likelihoods[-1] - log_likelihoods[-2] >= 1e-3:
        weighted_probs = {
            bucket: np.array(probs) * weights[bucket]
            for bucket, probs in held_out.items()
        }
        log_likelihoods.append(
            np.mean(
                np.concatenate(
                    [np.log(probs.sum(axis=1)) for probs in weighted_probs.values()]
                )
            )
        )
        for bucket, probs in weighted_probs.items():
            weights[bucket] = (
                (probs / probs.sum(axis=1, keepdims=True)).sum(axis=0)
                + 1 / probs.shape[1]
            ) / (len(probs) + 1)

    def log_probability(ngram):
        (depth, level), estimates = full_model.estimates(ngram, 1 / (vocab_size + 1))
        nearest_levels = sorted(
            (abs(bucket_level - level), bucket_level)
            for bucket_depth, bucket_level in weights
            if bucket_depth == depth
        )
        return math.log10(
            np.average(
                estimates,
                weights=(
                    weights[depth, nearest_levels[0][1]] if nearest_levels else None
                ),
            )
        )

    for doc_id, text in rows:
        counts = [full_model.grams[ngram[-1:]] for ngram in full_model.windows(text)]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + vocab_size + 1)) for count in counts
        )
        score = sum(map(log_probability, full_model.windows(text)))
        yield doc_id, len(counts), sum(map(bool, counts)), n_tokens, base_score, score


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


@pytest.mark.parametrize(
    "order, rows, layout",
    [
        pytest.param(3, ROWS + EDGE_CASE_ROWS, {}, id="one exchange"),
        pytest.param(
            2,
            ROWS + EDGE_CASE_ROWS[:-1],
            {"block_bytes": 3000, "fan_in": 3},
            id="a tree of exchanges",
        ),
    ],
)
def test_scores_match_reference_model(spark, order, rows, layout):
    train_filter = expr("doc_id % 5 != 0")
    tune_filter = expr("doc_id % 3 = 0")
    scores = score_documents(
        make_documents(spark, rows), train_filter, order, tune_filter, **layout
    )

    def sort_rows(results):
        return sorted(map(tuple, results), key=lambda row: (str(row[0]), row[-1]))

    expected = [
        (row[:4], pytest.approx(row[4:], rel=1e-6))
        for row in sort_rows(reference_scores(rows, order))
    ]
    assert [
        (row[:4], row[4:]) for row in sort_rows(scores.drop("trained_on").collect())
    ] == expected


def test_without_training_rows(spark):
    scores = score_documents(make_documents(spark, [(1, "two words")]), lit(False))
    assert [tuple(row) for row in scores.collect()] == [(1, False, 3, 0, 0, 0, 0)]
    assert score_documents(make_documents(spark, []), lit(True)).isEmpty()


def test_model_outperforms_add_one_baseline_on_held_out_documents(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
