"""An exact test of edit distance in built-in functions, which spares most pairs the full table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    greatest,
    length,
    levenshtein,
    lit,
    octet_length,
    position,
    sequence,
    split,
    sqrt,
    struct,
    substr,
    substring,
    when,
    zip_with,
)

from haulcast.llm.expressions import let

# Up to this length the distance itself is cheaper than its bounds.
_MAX_DIRECT_LENGTH = 64

# Lines are cut into pieces of at least this length, where this many characters agree.
_SHORTEST_PIECE, _ANCHOR = 24, 10

# More pieces than this in a row without such a place count as replaced whole.
_MEASURED_PIECES = 3

# Unrelated lines have used up their edits after this many characters for each edit allowed.
_PROBED_PER_EDIT = 1.6


def within_edit_distance(one: Column, other: Column, allowed: Column) -> Column:
    """Whether two strings are at most ``allowed`` edits apart, or null if one of them is null.

    The distance takes quadratic time, so long strings get it only where its bounds disagree.
    Editing them piece by piece or word by word never takes fewer edits, and cutting equally much
    off the same end of both never adds any.
    """
    allowed = allowed.cast("int")
    lengths = length(one), length(other)
    longest = greatest(*lengths)
    cut = greatest(longest - (allowed * _PROBED_PER_EDIT).cast("int"), lit(0))
    beginnings_fit, endings_fit = (
        _bounded_levenshtein(
            part(one, lengths[0] - cut), part(other, lengths[1] - cut), allowed
        )
        >= 0
        for part in (F.left, F.right)
    )
    whole_fits = _bounded_levenshtein(one, other, allowed) >= 0
    begin_alike = other.startswith(substring(one, 1, _ANCHOR))
    ends_fit = when(begin_alike, endings_fit & beginnings_fit)
    ends_fit = ends_fit.when(~begin_alike, beginnings_fit & endings_fit)
    parts_fit = _within_distance_by_segment(
        one, other, allowed
    ) | _within_distance_by_word(one, other, allowed)
    return (
        when(F.abs(lengths[0] - lengths[1]) > allowed, False)
        .when(longest <= _MAX_DIRECT_LENGTH, whole_fits)
        .when(one.isNotNull() & other.isNotNull(), parts_fit | (ends_fit & whole_fits))
    )


def _bounded_levenshtein(one: Column, other: Column, limit: Column) -> Column:
    """The edit distance, or -1 if it is over ``limit``."""
    return call_function("levenshtein", one, other, limit)


def _within_distance_by_word(one: Column, other: Column, allowed: Column) -> Column:
    """Whether ``allowed`` edits suffice word by word, which repetitive text cannot mislead."""
    left = split(one, " ")
    right = split(other, " ")
    edits = zip_with(left, right, lambda word, partner: levenshtein(word, partner))
    total = aggregate(edits, lit(0), lambda so_far, more: so_far + more)
    return (F.size(left) == F.size(right)) & (total <= allowed)


def _within_distance_by_segment(one: Column, other: Column, allowed: Column) -> Column:
    """Whether ``allowed`` edits suffice when both strings are cut at places where they agree."""
    # Reaching a place scans the string up to it, so longer strings get longer pieces.
    stride = greatest(sqrt(octet_length(one)).cast("int"), lit(_SHORTEST_PIECE))

    def cut(at: Column, to: Column, spare: Column) -> Column:
        return struct(at.alias("at"), to.alias("to"), spare.alias("spare"))

    def edits(piece: Column, partner: Column) -> Column:
        sizes = length(piece), length(partner)
        is_small = sqrt(sizes[0].cast("long") * sizes[1]) <= stride * _MEASURED_PIECES
        return when(is_small, levenshtein(piece, partner)).otherwise(greatest(*sizes))

    def step(last: Column, at: Column) -> Column:
        size = at - last.at
        piece = one.substr(last.at, size)

        def edited_up_to(to: Column) -> Column:
            spare = last.spare - edits(piece, other.substr(last.to, to - last.to))
            is_in_reach = (to > 0) & (F.abs(to - last.to - size) <= last.spare)
            return when(is_in_reach, cut(at, to, spare)).otherwise(last)

        anchor = position(substring(one, at, _ANCHOR), other, last.to)
        is_lost = (last.spare < 0) | (size > last.spare + stride * _MEASURED_PIECES)
        return (
            when(is_lost, last)
            .when(
                piece == other.substr(last.to, size),
                cut(at, last.to + size, last.spare),
            )
            .otherwise(let(anchor, edited_up_to))
        )

    def rests_fit(last: Column) -> Column:
        return edits(substr(one, last.at), substr(other, last.to)) <= last.spare

    places = sequence(lit(1), greatest(length(one), lit(1)), stride)
    return aggregate(places, cut(lit(1), lit(1), allowed), step, rests_fit)
