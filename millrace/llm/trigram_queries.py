"""Extract the trigrams that a text must contain to match a regular expression (after Cox, 2012).

A pattern is expanded into shapes: the literal strings it can match, with a gap placeholder for each unknown part.
A match contains all trigrams of at least one shape, so the query is an OR of ANDs. Trigrams are lower-case
ASCII, so one index serves patterns of either case.
"""

from __future__ import annotations

import re
import warnings
from re import _constants as ops
from re import _parser

MAX_SHAPES = 64
MAX_CLASS = 6

_GAP = "\0"
_UNKNOWN = frozenset([_GAP])

Shapes = frozenset[str]
Query = frozenset[frozenset[str]]


def _concat_shapes(prefixes: Shapes, suffixes: Shapes) -> Shapes:
    if len(prefixes) * len(suffixes) > MAX_SHAPES:
        suffixes = _UNKNOWN
    return frozenset(prefix + suffix for prefix in prefixes for suffix in suffixes)


def _class_shapes(members: list) -> Shapes:
    code_points: set[int] = set()
    for op, value in members:
        if op is ops.LITERAL:
            code_points.add(value)
        elif op is ops.RANGE and value[1] - value[0] < MAX_CLASS:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return _UNKNOWN
    shapes = frozenset(chr(code_point).lower() for code_point in code_points)
    return shapes if len(shapes) <= MAX_CLASS and max(code_points) < 128 else _UNKNOWN


def _repeat_shapes(min_repeats: int, max_repeats: int, body: Shapes) -> Shapes:
    if (min_repeats, max_repeats) == (0, 1):
        return body | {""}
    shapes = frozenset([""])
    for _ in range(min(min_repeats, 3)):
        shapes = _concat_shapes(shapes, body)
    return (
        shapes if min_repeats == max_repeats <= 3 else _concat_shapes(shapes, _UNKNOWN)
    )


def _sequence_shapes(sequence: _parser.SubPattern) -> Shapes:
    shapes = frozenset([""])
    for op, value in sequence:
        if op is ops.LITERAL:
            part = _class_shapes([(op, value)])
        elif op is ops.IN:
            part = _class_shapes(value)
        elif op is ops.BRANCH:
            part = frozenset().union(*map(_sequence_shapes, value[1]))
        elif op is ops.SUBPATTERN:
            part = _sequence_shapes(value[-1])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            part = _repeat_shapes(value[0], value[1], _sequence_shapes(value[2]))
        elif op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
            continue
        else:
            part = _UNKNOWN
        shapes = _concat_shapes(shapes, part)
    return shapes


def _trigrams(shape: str) -> frozenset[str]:
    return frozenset(
        part[start : start + 3]
        for part in shape.split(_GAP)
        for start in range(len(part) - 2)
    )


def trigram_query(pattern: str) -> Query | None:
    """Return trigram sets such that any matching text contains at least one full set, or None if no trigram is required.

    Patterns run on Java's regex engine, so syntax that Python parses differently or rejects also returns None.
    """
    if re.search(r"\\v|\[[^\]]*\[", pattern):
        return None
    try:
        with warnings.catch_warnings(action="error"):
            terms = {
                _trigrams(shape) for shape in _sequence_shapes(_parser.parse(pattern))
            }
    except (re.error, FutureWarning):
        return None
    if frozenset() in terms:
        return None
    return frozenset(term for term in terms if not any(other < term for other in terms))
