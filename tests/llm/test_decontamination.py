"""Decontamination tests using synthetic benchmark items and deliberately corrupted copies."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazegrid.llm import decontamination, qgram_filter, queries
from hazegrid.llm.batches import folding_table
from hazegrid.llm.decontamination import drop_contaminated, find_benchmark_items
from hazegrid.llm.qgram_filter import MatchRule, PatternIndex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    collect_row_counts,
    table,
)
from tests.reading_meter import metered


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def corrupt(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, using full dynamic programming."""
    codes = np.array([ord(char) for char in text])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(pattern, 1):
        costs = np.concatenate(
            [[row], np.minimum(costs[1:] + 1, costs[:-1] + (codes != ord(char)))]
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def split_pattern(pattern, rule):
    words = pattern.split()
    char_ngrams = [
        pattern[i : i + rule.part_chars]
        for i in range(len(pattern) - rule.part_chars + 1)
    ]
    word_ngrams = [
        " ".join(words[i : i + rule.part_words])
        for i in range(len(words) - rule.part_words + 1)
    ]
    return char_ngrams + [
        ngram for ngram in word_ngrams if len(ngram) >= rule.min_chars
    ]


def reference_matches(patterns, texts, rule=MatchRule()):
    """Return (edits, coverage, start, end) for each matching (text, pattern) index pair."""
    matches = PatternIndex(patterns, rule, folding_table("LMN")).search(texts)
    return {
        (text, pattern): tuple(details)
        for text, pattern, *details, _ in zip(*matches.values())
    }


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(40, 10, 0.15, 4, 20), MatchRule(50, 50, 0, 11, 30)]
)
@pytest.mark.parametrize("letters", ["ab", "abcdefghij"])
def test_qgram_filter_matches_full_alignment(rule, letters, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 500)
    rng = random.Random(5)
    patterns = [
        random_text(seed, n_words, letters)
        for seed, n_words in enumerate([2, 6, 9, 14, 20, 30])
    ]
    quotes = [
        corrupt(pattern, rng.randrange(len(pattern) // 4 + 1), rng)
        for pattern in patterns * 6
    ]
    texts = [
        f"{random_text(50 + n, n % 3 * 5, letters)} {text} {random_text(n + 99, n % 2 * 9)}"
        for n, text in enumerate(quotes)
    ]
    expected = {}
    for pattern_idx, pattern in enumerate(patterns):
        width = min(len(pattern), rule.window)
        offsets = {*range(0, len(pattern) - width, rule.stride), len(pattern) - width}
        for text_idx, text in enumerate(texts):
            text = f" {' '.join(text.split())} "
            edits = min(
                min_substring_edit_distance(pattern[i : i + width], text)
                for i in offsets
            )
            if len(pattern) < rule.min_chars:
                if text == f" {pattern} ":
                    expected[text_idx, pattern_idx] = 0
            elif edits <= rule.edit_budget(width):
                expected[text_idx, pattern_idx] = edits
            elif (edits := min_substring_edit_distance(pattern, text)) <= len(
                pattern
            ) * rule.error_rate:
                expected[text_idx, pattern_idx] = edits
            elif any(part in text for part in split_pattern(pattern, rule)):
                expected[text_idx, pattern_idx] = 0

    matches = PatternIndex(patterns, rule, folding_table("LMN")).search(texts)
    actual = {}
    for *pair, edits in zip(matches["text"], matches["pattern"], matches["edits"]):
        actual[tuple(pair)] = min(edits, actual.get(tuple(pair), edits))
    assert actual == expected and 0 < len(expected)


def test_matches_verbatim_parts_at_any_offset_but_not_short_phrases():
    item = random_text(1, 40)
    short_word_item = " ".join(word[:2] for word in random_text(2, 60).split())
    for pattern in (item, short_word_item):
        words = pattern.split()
        parts = [" ".join(words[i : i + 13]) for i in range(len(words) - 12)]
        assert set(
            reference_matches([pattern], [f"123 {part} 456" for part in parts])
        ) == {(n, 0) for n in range(len(parts))}
        assert not reference_matches(
            [pattern],
            [f"123 {' '.join(words[i : i + 6])} 456" for i in range(len(words))],
        )
    parts = [f"0{item[i : i + 55]}0" for i in range(len(item) - 54)]
    assert reference_matches([item], parts) == {
        (n, 0): (0, 55 / len(item), 1, 56) for n in range(len(parts))
    }
    assert not reference_matches(
        [item], [f"0{item[i : i + 54]}0" for i in range(len(item))]
    )


def test_quote_with_two_changed_middle_words_is_fully_aligned():
    head = random_text(3, 20)[:50].strip()
    tail = random_text(4, 20)[:50].strip()
    item = f"{head} yellow river {tail}"
    quote = f"{head} 123456 12345 {tail}"
    texts = [f"So: {quote}.", f"{head} 1234567 12345 {tail}", head, tail]
    assert reference_matches([item], texts) == {(0, 0): (11, 1.0, 4, 4 + len(quote))}


@pytest.mark.parametrize("length", [30, 31, 40, 50, 110, 150, 199, 330, 1999])
def test_full_item_match_allows_at_most_ten_percent_edits(length):
    item = "".join(random.Random(length).choices("abcdefghij", k=length))

    def substitute_chars(n_edits):
        positions = set(np.linspace(0, length - 1, n_edits + 2)[1:-1].astype(int))
        return "".join("0" if i in positions else char for i, char in enumerate(item))

    matches = reference_matches(
        [item],
        [substitute_chars(length // 10), substitute_chars(length // 10 + 1)],
        MatchRule(q=26),
    )
    assert matches == {(0, 0): (length // 10, 1.0, 0, length)}
    assert (0, 0) in reference_matches([item], [substitute_chars(length // 10)])


def test_finds_matches_among_edge_case_rows_regardless_of_block_size(spark):
    item = random_text(1, 40)
    other_item = random_text(2, 12)
    reformatted = item.upper().replace(" ", "!!\n")
    contaminated = [
        (1, f"😀😀 {reformatted}. And so on"),
        (2, corrupt(item, 12, random.Random(0))),
        (3, f"{LONG_TEXT} {other_item}"),
        (4, item[:60]),
        (5, item[60:120]),
        (None, f"{other_item} {item[:130]}"),
        (905, other_item),
        (905, other_item),
    ]
    clean = [*EDGE_CASE_ROWS, (6, "Yes, it is"), (7, item[:50]), (8, item[60:110])]
    docs = make_documents(spark, clean + contaminated)
    items = make_benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, other_item),
            (3, None),
            (4, ""),
            (5, "Yes"),
            (6, "?" * 50),
        ],
    )
    matches = find_benchmark_items(docs, items)
    assert collect_row_counts(matches, "doc_id", "item_id") == Counter(
        [
            (1, 1),
            (2, 1),
            (3, None),
            (4, 1),
            (5, 1),
            (None, None),
            (None, 1),
            (905, None),
            (905, None),
        ]
    )
    assert collect_row_counts(
        matches.filter("doc_id = 1"), "edits", "coverage", "start", "end"
    ) == {(0, 1.0, 3, 3 + len(reformatted)): 1}
    assert collect_row_counts(matches.filter("doc_id IN (1, 4)"), "doc_id", "kind") == {
        (1, "window"): 1,
        (4, "part"): 1,
    }
    assert collect_row_counts(
        find_benchmark_items(docs, items, block_chars=1), "*"
    ) == collect_row_counts(matches, "*")

    filtered = drop_contaminated(docs, items)
    assert filtered.columns == docs.columns and collect_row_counts(
        filtered, "doc_id", "text"
    ) == Counter(clean)


def test_multi_block_benchmark_scans_corpus_once_and_is_not_collected(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    items = [random_text(n, 20)[:90].strip() for n in range(600)]
    quotes = {
        n: " ".join(corrupt(items[n], n % 17, rng).split()) for n in range(0, 600, 5)
    }
    rows = [
        (n, f"{random_text(1000 + n, 600)} {quotes.get(n, 'clean')} end")
        for n in range(600)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents"))
    corpus_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("documents/*.parquet")
    )
    docs = spark.read.parquet(str(tmp_path / "documents"))
    benchmark = make_benchmark(spark, list(enumerate(items)))

    original_collect = type(docs).collect
    collected = []

    def recording_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    with monkeypatch.context() as patch, metered(spark) as metrics:
        patch.setattr(decontamination, "_HELD_BYTES", 100_000)
        patch.setattr(type(docs), "collect", recording_collect)
        matches = find_benchmark_items(docs, benchmark, block_chars=2_000)
    assert (
        0.9 * corpus_bytes < metrics["read"] < 1.5 * corpus_bytes
        and sum(map(len, collected)) == 1
    )

    edits = {n: min_substring_edit_distance(items[n], rows[n][1]) for n in quotes}
    within_budget = {
        (n, n, distance)
        for n, distance in edits.items()
        if distance <= len(items[n]) // 10
    }
    assert collect_row_counts(
        matches.filter("kind != 'part'"), "doc_id", "item_id", "edits"
    ) == Counter(within_budget)
    assert 40 < len(within_budget) < len(quotes)


def test_short_items_match_exactly_and_skipped_items_are_logged(spark, caplog):
    chinese = "小明有三个苹果又买了五个现在一共有几个苹果"
    items = make_benchmark(
        spark,
        [
            (1, "Who wrote Emma?"),
            (2, chinese),
            (3, "2 + 2\n= 4"),
            (4, "x"),
            (5, "?!"),
            (6, None),
        ],
    )
    contaminated = [
        (1, "who wrote EMMA"),
        (2, "Quiz\r\n- Who wrote Emma?\nAusten"),
        (3, f"问题{chinese}呢"),
        (4, "2+2\n=4\nX"),
    ]
    clean = [
        (5, "She who wrote Emma"),
        (6, "Who wrote Emmas"),
        (7, "Who wrote Emmy?"),
        (8, chinese[1:]),
        (9, "?!"),
    ]
    docs = make_documents(spark, contaminated + clean + [(10, None)])
    assert collect_row_counts(
        find_benchmark_items(docs, items), "doc_id", "item_id", "edits", "start", "end"
    ) == Counter(
        [
            (1, 1, 0, 0, 14),
            (2, 1, 0, 8, 22),
            (3, 2, 0, 2, 2 + len(chinese)),
            (4, 3, 0, 0, 6),
            (4, 4, 0, 7, 8),
        ]
    )
    assert re.search(r"2 benchmark items .* skipped: \[(5, 6|6, 5)\]", caplog.text)
    strictly_filtered = drop_contaminated(docs, items, on_short_lines=True)
    assert collect_row_counts(strictly_filtered, "doc_id", "text") == Counter(
        [*clean, (10, None)]
    )
    assert collect_row_counts(docs, "doc_id") - collect_row_counts(
        drop_contaminated(docs, items), "doc_id"
    ) == {(3,): 1}


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents(spark, []), make_benchmark(spark, [(1, random_text(1, 40))])
    ).isEmpty()
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_flags_only_contaminated_documents_in_sample_corpus(spark, medium_dir):
    def read_normalized(table_name):
        rows = pq.read_table(f"{medium_dir}/{table_name}.parquet").to_pylist()
        return [
            (row.get("doc_id"), " ".join(re.findall(r"\w+", row["text"].lower())))
            for row in rows
        ]

    docs = read_normalized("documents")
    items = [text for _, text in read_normalized("benchmark")]
    flagged = dict(
        queries.benchmark_contamination(spark, medium_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert len(flagged) == len(docs) and any(flagged.values())
    for doc_id, text in docs:
        if flagged[doc_id]:
            assert any(
                item[i : i + 60] in text
                for item in items
                for i in range(len(item) - 59)
            )
        else:
            assert not any(item in text for item in items)
