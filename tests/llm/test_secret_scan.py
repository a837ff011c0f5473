"""Test secret scanning. All credentials are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazegrid.llm import queries
from hazegrid.llm.secret_scan import (
    RULES,
    SecretRule,
    candidates,
    scan_secrets,
    build_trigram_index,
)
from hazegrid.llm.trigram_query import MATCH_ALL, build_trigram_query
from hazegrid.storage import save
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, assert_native_plan, make_documents

TEXTS = [
    '😀é token = "' + "0f" * 20 + '" and AKIA' + "A" * 16 + " AKIA" + "B" * 15,
    "secret=token: abcdefg PassWord':'hunter22 APIKEY=123456 api_key : 12345",
    "toKen=abcdef to\u212aen=abcdef " + "a" * 23 + " " + "b" * 24,
    "-----BEGIN RSA PRIVATE KEY----- ghp_"
    + "x" * 36
    + " xoxb-"
    + "1" * 20
    + " sk_live_"
    + "z" * 24,
    "AIza"
    + "y" * 35
    + " Bearer eyJ"
    + "h" * 9
    + ".eyJ"
    + "p" * 9
    + "."
    + "s" * 20
    + " db://me:pass@host",
    "tok oke ken, but nothing to find",
    "passwd=abcdefgh " * 20_000,
]


def reference_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def collect_spans(result):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in result.collect()
    )


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, term) for term in query.terms
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "Abc", "[ab]", "[^a]", "[a-z]", ".", "é", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"])).map(
            lambda pair: "(?:%s)%s" % pair
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(subpattern, data):
    pattern = f"x{subpattern}y"
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_trigram_queries_are_selective():
    assert build_trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}
    query = build_trigram_query("(?i)(token|api_?key)=")
    assert (
        satisfies("APIKEY=", query)
        and satisfies("token=", query)
        and not satisfies("api token key=", query)
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    with pytest.raises(ValueError, match="without taking a character"):
        build_trigram_query("a*")


def test_spans_match_full_scan(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(TEXTS),
        (None, TEXTS[0]),
        (-1, TEXTS[1]),
        (905, TEXTS[3]),
    ]
    result = scan_secrets(make_documents(spark, rows))
    assert_native_plan(result)
    assert collect_spans(result) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert {kind for text in TEXTS for kind, _, _ in reference_spans(text)} == {
        rule.kind for rule in RULES
    }
    assert scan_secrets(make_documents(spark, [])).isEmpty()


def test_stored_index_prunes_candidates_for_new_rules(spark, tmp_path):
    rows = [
        (0, "PIN-1234"),
        (1, "spin-off"),
        (2, "pin alone"),
        (3, "plug-in-place"),
        (70, "nothing"),
    ]
    docs = make_documents(spark, rows)
    rules = [SecretRule("pin", r"PIN-\d+")]
    index = save(build_trigram_index(docs), str(tmp_path / "index"))
    assert [
        tuple(row)
        for row in candidates(index, [build_trigram_query(rules[0].pattern)]).collect()
    ] == [(0, [0b11])]
    assert collect_spans(scan_secrets(docs, rules, index)) == Counter(
        (doc_id, reference_spans(text, rules)) for doc_id, text in rows
    )


def test_secret_findings_for_single_document(spark, tmp_path):
    text = "é secret=token: abcdefg token=" + "a" * 24 + " db://me:pass@host"
    make_documents(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:24:54,hex:30:54"
    assert tuple(queries.secret_findings(spark, str(tmp_path)).first()) == (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},url_password:57:68",
    )


def test_corpus_secret_counts_match_sql(spark, medium_dir):
    counts = queries.secret_findings(spark, medium_dir).drop("base_sha256", "spans")
    assert_same_rows(counts.toArrow(), run_sql(queries.SECRET_COUNTS_SQL, medium_dir))
