"""Convert a regular expression into a Boolean trigram query that every matching text satisfies.

Based on Cox, "Regular expression matching with a trigram index" (2012). Queries use lowercase ASCII, so they are
case-insensitive. Unsupported constructs match anything, which reduces selectivity but never causes false negatives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

_MAX_EXPANSIONS = 16
_MAX_CHAR_CLASS_SIZE = 6


@dataclass(frozen=True)
class Query:
    """An AND of `terms` if `needs_all` is set, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ({term} if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = Query(True, frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        Query(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _any_literal_query(literals: set[str]) -> Query:
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in literals
    )


def _expand_char_class(members: list) -> set[str] | None:
    """Expand a small ASCII character class into its lowercase characters. Return None for any other class."""
    code_points: list[int] = []
    for opcode, value in members:
        if opcode not in (_parser.LITERAL, _parser.RANGE):
            return None
        first, last = value if opcode is _parser.RANGE else (value, value)
        code_points.extend(range(first, last + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return (
        characters
        if max(code_points) < 128 and len(characters) <= _MAX_CHAR_CLASS_SIZE
        else None
    )


def _analyze_element(opcode, value) -> tuple[set[str] | None, Query]:
    """Return the literals an element can match (None unless the set is small) and a query its matches satisfy."""
    if opcode is _parser.LITERAL or opcode is _parser.IN:
        return (
            _expand_char_class(value if opcode is _parser.IN else [(opcode, value)]),
            MATCH_ALL,
        )
    if opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is _parser.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is _parser.BRANCH:
        literals, queries = zip(*map(_analyze_sequence, value[1]))
        can_expand = all(literals) and sum(map(len, literals)) <= _MAX_EXPANSIONS
        return set().union(*literals) if can_expand else None, _any_of(queries)
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if min_repeats == 0:
            literals = _analyze_sequence(body)[0]
            return literals | {""} if literals and max_repeats == 1 else None, MATCH_ALL
        literals, query = _analyze_sequence(list(body) * min(min_repeats, 3))
        return literals if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _analyze_sequence(elements: Iterable) -> tuple[set[str] | None, Query]:
    """Expand consecutive elements into size-limited sets of literals. A match must contain a literal from each set."""
    expansions, required = {""}, []
    for element in elements:
        literals, query = _analyze_element(*element)
        if literals and len(expansions) * len(literals) <= _MAX_EXPANSIONS:
            expansions = {
                prefix + suffix for prefix in expansions for suffix in literals
            }
        else:
            required += [_any_literal_query(expansions), query]
            expansions = literals or {""}
    return None if required else expansions, _all_of(
        [*required, _any_literal_query(expansions)]
    )


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a regex in the syntax common to Java and Python, or `MATCH_ALL` if no trigram is required."""
    parsed = _parser.parse(pattern)
    if parsed.getwidth()[0] == 0:
        raise ValueError(
            f"The pattern {pattern!r} can match without taking a character."
        )
    return _analyze_sequence(parsed)[1]
