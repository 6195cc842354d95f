"""Parse assignments in source code and configuration, and trace the data flow of literals.

A single lenient lexer covers the common syntaxes, so it also works on snippets embedded in prose:
``name = "a" + other``, ``name: str = f"{other}"``, ``obj["name"] = ...``, ``name := ...``,
``'name' => ...``, JSON and YAML keys, ``export NAME=${OTHER}``, ``#define NAME ...`` and
``<name>value</name>``.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      (?<![\w.-]) -{{0,2}} (?P<name>{_NAME}) ["']? \]? [ \t]*+
      (?: :[ \t]*+ &?(?i:str|string|bytes|final) [ \t]*+ (?==) )?
      (?P<operator> := | => | =(?![=~]) | :(?![:/]) ) [ \t]*+
    | \#define [ \t]++ (?P<macro>\w++) [ \t]++
    | < (?P<tag>{_NAME}) > (?= [^<\s]++ </(?P=tag)> )
    """,
    re.VERBOSE | re.ASCII,
)
_QUOTED_VALUE = re.compile(
    r"""
    (?: \(\s*+ )? [bfruBFRU@$]{0,2}
    (?: "{3} ((?:[^"\\]|\\.|"(?!""))*+) "{3} | '{3} ((?:[^'\\]|\\.|'(?!''))*+) '{3}
      | " ((?:[^"\\\n]|\\.)*+) " | ' ((?:[^'\\\n]|\\.)*+) ' | ` ([^`]*+) ` )
    """,
    re.VERBOSE | re.DOTALL,
)
_UNQUOTED_VALUE = re.compile(r"""(?:\$\{\w++\}|[^\s"'`,;<>(){}\[\]])++""")
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]++(?=["'])""")
_PLACEHOLDER = re.compile(r"[$#]?\{([\w.]++)\}|\$([A-Za-z_]\w*+)")
_STATEMENT_END = re.compile(r"[ \t]*+(?:[\r\n;#]|//|\Z)")
_IDENTIFIER = re.compile(r"[$*]?[A-Za-z_]++(?:\.[A-Za-z_]++)*+[.!?]?")


class Assignment(NamedTuple):
    """An assigned name, the spans of its literals and the earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]]
    reads: list[int]


class LiteralFlow(NamedTuple):
    """A literal and the most sensitive name it flows into, ``hops`` assignments downstream.

    ``is_piece`` is true if the literal is concatenated with other text along the way.
    """

    start: int
    end: int
    value: str
    target: str
    sensitivity: float
    hops: int
    is_piece: bool


def parse_assignments(text: str) -> list[Assignment]:
    """Parse all assignments in order, resolving each reference to the name's latest assignment."""
    assignments, symbol_table, position = [], {}, 0
    while target := _TARGET.search(text, position):
        name = target["name"] or target["macro"] or target["tag"]
        assignment = Assignment(name, [], [])
        position = _parse_value(target, symbol_table, assignment)
        symbol_table[name] = len(assignments)
        assignments.append(assignment)
    return assignments


def trace_literal_flows(
    text: str, get_sensitivity: Callable[[str], float]
) -> Iterator[LiteralFlow]:
    """Yield the literals that flow into a sensitive name, directly or through other names."""
    assignments = parse_assignments(text)
    sinks = [
        (get_sensitivity(assignment.name), 0, assignment.name, False)
        for assignment in assignments
    ]
    # Values only flow forward, so one backward pass propagates each sink to all of its sources.
    for index in reversed(range(len(assignments))):
        (sensitivity, hops, target, is_fragment), (_, literals, references) = (
            sinks[index],
            assignments[index],
        )
        is_fragment |= len(literals) + len(references) > 1
        for source in references:
            if sensitivity > sinks[source][0]:
                sinks[source] = (sensitivity, hops + 1, target, is_fragment)
        if sensitivity:
            for start, end in literals:
                yield LiteralFlow(
                    start, end, text[start:end], target, sensitivity, hops, is_fragment
                )


def _parse_value(
    target: re.Match, symbol_table: dict[str, int], assignment: Assignment
) -> int:
    """Parse concatenated terms into ``assignment`` and return the position to resume scanning at.

    Scanning resumes inside quoted terms, because connection strings contain nested assignments.
    Parsing stops at a call or index expression, since neither is a constant.
    """
    text, position = target.string, target.end()
    resume_position = position
    while term := _QUOTED_VALUE.match(text, position) or _UNQUOTED_VALUE.match(
        text, position
    ):
        if term.re is _QUOTED_VALUE:
            _parse_literal(text, *term.span(term.lastindex), symbol_table, assignment)
        elif text.startswith(("(", "["), term.end()):
            return term.end()
        elif (name := term[0].lstrip("$*")) in symbol_table:
            assignment.reads.append(symbol_table[name])
        elif position == target.end() and _is_unquoted_literal(target, term):
            _parse_literal(text, *term.span(), symbol_table, assignment)
        if term.re is _UNQUOTED_VALUE and position == target.end():
            resume_position = term.end()
        if not (concat_operator := _CONCAT_OPERATOR.match(text, term.end())):
            break
        position = concat_operator.end()
    return resume_position


def _is_unquoted_literal(target: re.Match, term: re.Match) -> bool:
    """Check whether an unquoted value is a literal, not prose or a variable defined elsewhere."""
    if target["tag"]:
        return True
    ends_statement = bool(_STATEMENT_END.match(term.string, term.end()))
    if _IDENTIFIER.fullmatch(term[0]):
        is_env_var = (
            target["operator"] == "=" and target[0] == f"{target['name'].upper()}="
        )
        return ends_statement and is_env_var and term[0][0] != "$"
    return ends_statement or target["operator"] != ":"


def _parse_literal(
    text: str,
    start: int,
    end: int,
    symbol_table: dict[str, int],
    assignment: Assignment,
) -> None:
    """Add a literal's text spans and its interpolated known names to ``assignment``."""
    for placeholder in _PLACEHOLDER.finditer(text, start, end):
        if (name := placeholder[placeholder.lastindex]) in symbol_table:
            assignment.reads.append(symbol_table[name])
            if start < placeholder.start():
                assignment.literals.append((start, placeholder.start()))
            start = placeholder.end()
    if start < end:
        assignment.literals.append((start, end))
