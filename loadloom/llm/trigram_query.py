"""Convert a regular expression to a Boolean trigram query that every match satisfies (Cox, 2012).

A trigram is three bytes of UTF-8 with ASCII letters lowercased. A query can produce false
positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Subpatterns that can match more strings than this are not enumerated.
_MAX_EXACT_STRINGS = 16
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


type Query = bytes | AllOf | AnyOf
# The exact set of strings a subpattern can match, or a query if there are too many to enumerate.
type _Knowledge = set[bytes] | Query

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the query for a pattern under `re.ASCII`, or `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def iter_trigrams(query: Query) -> Iterator[bytes]:
    if isinstance(query, bytes):
        yield query
    else:
        for subquery in query.parts:
            yield from iter_trigrams(subquery)


def _all_of(queries: Iterable[Query]) -> Query:
    subqueries = frozenset(queries) - {MATCH_ALL}
    return next(iter(subqueries)) if len(subqueries) == 1 else AllOf(subqueries)


def _any_of(queries: Iterable[Query]) -> Query:
    subqueries = frozenset(queries)
    if MATCH_ALL in subqueries:
        return MATCH_ALL
    return next(iter(subqueries)) if len(subqueries) == 1 else AnyOf(subqueries)


def _as_query(known: _Knowledge) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _Knowledge:
    """Expand adjacent subpatterns into exact strings up to the size limit, and AND the segments."""
    required_queries, exact_strings = [], {b""}
    for part in (part for node in nodes for part in _analyze_node(*node)):
        if not isinstance(part, set):
            required_queries += [_as_query(exact_strings), part]
            exact_strings = {b""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required_queries.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of([*required_queries, _as_query(exact_strings)])
        if required_queries
        else exact_strings
    )


def _analyze_node(opcode, argument) -> list[_Knowledge]:
    """Convert a regex parse node to a sequence of exact string sets or queries, in match order."""
    if opcode is syntax.LITERAL:
        return [_analyze_character_class([(opcode, argument)])]
    if opcode is syntax.IN:
        return [_analyze_character_class(argument)]
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    if opcode is syntax.SUBPATTERN:
        _, added_flags, _, body = argument
        # With Unicode case folding, a letter can match more than its ASCII case variants.
        return [MATCH_ALL if added_flags & re.UNICODE else _analyze_sequence(body)]
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        if all(isinstance(branch, set) for branch in branches):
            return [set().union(*branches)]
        return [_any_of(map(_as_query, branches))]
    if opcode in _REPEAT_OPCODES:
        min_repeats = argument[0]
        max_repeats = argument[1]
        body = _analyze_sequence(argument[2])
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
            return [body | {b""}]
        if min_repeats == max_repeats <= 3:
            return [body] * min_repeats
        return [*[body] * min(min_repeats, 3), MATCH_ALL]
    return [MATCH_ALL]


def _analyze_character_class(members: list[tuple]) -> _Knowledge:
    code_points: list[int] = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.append(argument)
        elif opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            code_points.extend(range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }
