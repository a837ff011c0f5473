"""Language identification tests using synthetic languages, each generated from its own alphabet."""

import math
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hazegrid.llm import language, queries
from hazegrid.llm.batches import folding_table
from hazegrid.llm.language import (
    LanguageModel,
    build_codewords,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    collect_row_counts,
)

LETTERS = {
    "aa": "abcde",
    "bb": "defgh",
    "cc": "ghijk",
    "dd": "jklmn",
    "ee": "mnopq",
    "ff": "абвгд",
    "gg": "aeinqг",
}
LABELLED_ROWS = [
    (n, random_text(n, 150, letters), lang)
    for n, (lang, letters) in enumerate([*LETTERS.items()] * 6)
]


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 9, 40])
def test_codewords_differ_in_more_than_half_their_bits(n_languages):
    codewords = build_codewords(n_languages)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


@pytest.mark.parametrize(
    ("n_languages", "n_bits"), [(65, 56), (100, 56), (256, 64), (1000, 80)]
)
def test_codeword_length_grows_logarithmically_for_many_languages(n_languages, n_bits):
    codewords = build_codewords(n_languages)
    distances = (n_bits - codewords @ codewords.T)[np.triu_indices(n_languages, 1)] / 2
    assert (
        codewords.shape == (n_languages, n_bits) and distances.min() >= 0.375 * n_bits
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_short_codewords_distinguish_100_languages(spark):
    rng = np.random.default_rng(0)
    alphabet = list("abcdefghijklmnopqrstuvwxyzабвгдежзиклмнопрстуф")
    letters = {
        f"l{n}": "".join(rng.choice(alphabet, 5, replace=False)) for n in range(100)
    }
    model = fit_languages(
        make_documents(
            spark,
            [
                (n, random_text(n, 800, letters[lang]), lang)
                for n, lang in enumerate(letters)
            ],
        )
    )
    held_out = [
        random_text(1000 + n, 40, letters[lang])
        for n, lang in enumerate(model.languages)
    ]
    predicted, _, _ = model.decode(model.margins(held_out, folding_table("LM")))
    assert (predicted == np.arange(100)).mean() >= 0.98 and model.weights.nbytes < 60e6


def test_decoding_corrects_single_bit_errors_and_detects_ties():
    codewords = build_codewords(4)
    model = LanguageModel(
        ("a", "b", "c", "d"), codewords, np.zeros((0, 7)), np.ones((4, 7))
    )
    predicted, score, loss_gap = model.decode(5 * codewords[2] * (1 - 2 * np.eye(7)))
    assert (predicted == 2).all() and (score > 0.99).all() and (loss_gap > 5).all()
    predicted, score, loss_gap = model.decode(5 * (codewords[1:2] + codewords[3:4]))
    assert (predicted[0], score[0], loss_gap[0]) == (
        1,
        pytest.approx(0.5, abs=0.01),
        pytest.approx(0),
    )


def test_edge_case_rows_and_mixed_language_texts(spark):
    model = fit_languages(
        make_documents(
            spark,
            [
                *LABELLED_ROWS,
                *EDGE_CASE_ROWS,
                (1, None, "aa"),
                (2, "123", "no letters"),
            ],
        )
    )
    assert model.languages == tuple(LETTERS)
    unambiguous_rows = [
        (100 + n, random_text(100 + n, 20, letters).upper(), lang)
        for n, (lang, letters) in enumerate(LETTERS.items())
    ]
    unambiguous_rows.append(
        (200, f"{random_text(0, 300, 'abcde')} {random_text(0, 90_000, 'jklmn')}", "dd")
    )
    non_alpha_rows = [(300, None), (301, ""), (302, "12 + 3 = 15 😀")]
    mixed_rows = [
        (400 + n, f"{random_text(n, n, 'abcde')} {random_text(n, 200 - n, 'абвгд')}")
        for n in range(70, 130)
    ]

    docs = make_documents(
        spark, [*unambiguous_rows, *non_alpha_rows, *mixed_rows, *EDGE_CASE_ROWS]
    )
    predictions = identify_languages(docs, model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row.doc_id for row in docs.select("doc_id").collect()
    )
    by_id = {row.doc_id: tuple(row[1:]) for row in predictions}
    assert all(
        by_id[doc_id] == (lang, pytest.approx(1, abs=0.05), False)
        for doc_id, _, lang in unambiguous_rows
    )
    assert all(by_id[doc_id] == ("und", 0, False) for doc_id, _ in non_alpha_rows)
    assert {by_id[doc_id][0] for doc_id, _ in mixed_rows} == {"aa", "ff"}
    assert any(by_id[doc_id][2] for doc_id, _ in mixed_rows)

    filtered = drop_unidentified(docs, model)
    expected = Counter(
        (row.doc_id,)
        for row in predictions
        if row.lang_pred != "und" and not row.ambiguous
    )
    assert (
        filtered.columns == docs.columns
        and collect_row_counts(filtered, "doc_id") == expected
    )


def test_sampling_is_independent_of_ids_and_partitioning(spark):
    null_id_docs = make_documents(
        spark, [(None, text, lang) for _, text, lang in reversed(LABELLED_ROWS)]
    ).coalesce(1)
    first, second = (
        fit_languages(docs, passages_per_language=5)
        for docs in (make_documents(spark, LABELLED_ROWS), null_id_docs)
    )
    assert np.array_equal(first.weights, second.weights)
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(null_id_docs, max_languages=6)


def test_fewer_than_two_languages(spark):
    docs = make_documents(spark, [(1, "word", "xx"), (2, "42", None)])
    monolingual_model = fit_languages(docs)
    empty_model = fit_languages(make_documents(spark, []))
    assert collect_row_counts(
        identify_languages(docs, monolingual_model), "*"
    ) == Counter([(1, "xx", 1, False), (2, "und", 0, False)])
    assert collect_row_counts(identify_languages(docs, empty_model), "lang_pred") == {
        ("und",): 2
    }
    assert collect_row_counts(drop_unidentified(docs, empty_model), "doc_id") == {
        (1,): 1
    }
    assert identify_languages(make_documents(spark, []), monolingual_model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    n_documents, accuracy = held_out.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_documents > 200 and accuracy > 0.97


def random_model(n_languages: int) -> LanguageModel:
    rng = np.random.default_rng(0)
    codewords = build_codewords(n_languages)
    weights = rng.standard_normal((1 << 18, codewords.shape[1]), np.float32)
    return LanguageModel(
        tuple(map(str, range(n_languages))),
        codewords,
        weights,
        rng.uniform(0.2, 2, codewords.shape),
    )


def reference_losses(model: LanguageModel, text: str) -> list[float]:
    codes = [0, 0, 0, *map(ord, re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")), 0, 0, 0]
    total = np.zeros(model.code.shape[1])
    n = len(codes) - 3
    for i in range(n):
        ngram_hash = 1
        for code in codes[i : i + 4]:
            ngram_hash = (ngram_hash + code) * 0x9E3779B97F4A7C15 % 2**64
            total += model.weights[ngram_hash >> 46]
    margins = total * math.sqrt(min(n, 120)) / n
    return [
        sum(
            weight * math.log1p(math.exp(-bit * margin))
            for bit, margin, weight in zip(codeword, margins, weights)
        )
        for codeword, weights in zip(model.code, model.reliability)
    ]


def test_sliced_margins_and_weighted_decoding_match_reference(monkeypatch):
    monkeypatch.setattr(language, "_SLICE_CHARS", 7)
    model = random_model(9)
    texts = ["a", "Ab,  c" + " " * 30 + "Д", *(random_text(n, n) for n in range(1, 40))]
    predicted, score, loss_gap = model.decode(model.margins(texts, folding_table("LM")))
    for i, losses in enumerate(reference_losses(model, text) for text in texts):
        best, second = sorted(losses)[:2]
        expected = (
            losses.index(best),
            1 / sum(math.exp(best - loss) for loss in losses),
            second - best,
        )
        assert (predicted[i], score[i], loss_gap[i]) == pytest.approx(
            expected, abs=1e-4
        )


def test_peak_memory_is_bounded_for_long_text_with_100_languages():
    model = random_model(100)
    text = random_text(1, 1000) * 340
    fold_table = folding_table("LM")
    tracemalloc.start()
    model.decode(model.margins([text], fold_table))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(text) > 2e6 and peak < 50e6
