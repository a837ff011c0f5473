"""Scan for credentials with an inverted trigram index, using only DataFrame functions.

Each rule's regex is compiled to a Boolean trigram query. Evaluating it on the postings yields a small candidate set,
and the regex runs only on those candidates. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    exists,
    expr,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hazegrid.llm.columns import bind, part_spans, sanitized_text
from hazegrid.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from hazegrid.storage import snapshot


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost, non-overlapping matches of `pattern` whose capture `group` reaches `min_chars`."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_chars=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the publicly documented formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{32,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

_BLOCK = "shiftright(CAST(doc_id AS BIGINT), 6)"
_MEMBER = "shiftleft(1L, CAST(doc_id & 63 AS INT))"
_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings for each byte `trigram` of the lowercased texts, as a `members` bitmap per `block` of 64 ids.

    This spreads a common trigram over many small rows and avoids a hot key. Persist the index to reuse it across scans.
    If left lazy, it is built only for the trigrams a scan needs, since Spark pushes that filter below the shuffle.
    """
    lowercase_bytes = lower(sanitized_text()).cast("binary").alias("bytes")
    return (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", lowercase_bytes)
        .selectExpr("*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS at")
        .groupBy(expr("substring(bytes, at, 3) AS trigram"), expr(f"{_BLOCK} AS block"))
        .agg(expr(f"bit_or({_MEMBER}) AS members"))
    )


def _candidate_bitmap_agg(query: Query | str) -> Column:
    """Aggregate a block's postings into a bitmap of the documents that satisfy the query."""
    if isinstance(query, str):
        return bit_or(
            when(col("trigram") == lit(query.encode()), col("members")).otherwise(0)
        )
    bitmaps = map(_candidate_bitmap_agg, query.terms)
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if query.needs_all else left.bitwiseOR(right)
        ),
        bitmaps,
    )


def candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that has candidates, with a `bitmaps` array holding one candidate bitmap per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = index.filter(col("trigram").cast("string").isin(query_trigrams))
    blocks = postings.groupBy("block").agg(
        array(*map(_candidate_bitmap_agg, queries)).alias("bitmaps")
    )
    return blocks.filter(exists("bitmaps", lambda bitmap: bitmap != 0))


def _find_rule_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans where `rule` matches `text`, or null if its pattern doesn't match."""

    def label_span(span: Column, capture: Column) -> Column:
        fields = struct(span["start"], lit(rule_idx), span["end"], lit(rule.kind))
        return when(length(capture) >= rule.min_chars, fields)

    def locate_matches(matches: Column) -> Column:
        captures = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        spans = zip_with(
            part_spans(split(text, rule.pattern), matches), captures, label_span
        )
        return when(size(matches) > 0, array_compact(spans).cast(_SPANS_TYPE))

    return bind(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and the secret `spans` (`kind`, `start`, `end`) of each row, sorted by start, then rule order.

    A span covers a full match, in zero-based code points with an exclusive end; spans of different rules may overlap.
    `index` is a persisted `build_trigram_index` result that covers `docs`. Ids must be integers. Rows with a null id
    can't be indexed and are scanned in full; rows with duplicate ids are each verified against their own text.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    texts = docs.select(
        "doc_id", sanitized_text().alias("text"), expr(f"{_BLOCK} AS block")
    )
    if queries:
        candidate_blocks = candidates(
            build_trigram_index(docs) if index is None else index,
            list(queries.values()),
        )
        texts = texts.join(
            snapshot(candidate_blocks, "secret-candidates"), "block", "left"
        )

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(col("text"), rule, rule_idx)
        if rule not in queries:
            return spans
        return when(
            expr(
                f"doc_id IS NULL OR (bitmaps[{list(queries).index(rule)}] & {_MEMBER}) != 0"
            ),
            spans,
        )

    spans_by_rule = array(*(apply_rule(i, rule) for i, rule in enumerate(rules))).cast(
        f"array<{_SPANS_TYPE}>"
    )
    ordered = sort_array(flatten(array_compact(spans_by_rule)))
    spans = transform(
        ordered,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))
