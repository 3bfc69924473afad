"""String edit distances up to two, and the deletion variants used to find candidate matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.columns import let

MAX_DISTANCE = 2


def delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at the 1-based `position`. Position 0 leaves the text unchanged."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def _common_prefix_length(a: Column, b: Column) -> Column:
    lengths = F.sequence(F.lit(1), F.greatest(F.length(a), F.length(b)))
    return F.size(F.filter(lengths, lambda n: F.left(a, n) == F.left(b, n)))


def _transposition_distance(a: Column, b: Column) -> Column:
    """Return the distance between two distinct strings if a transposition fixes their first mismatch, else null."""

    def distance_from_mismatch(x: Column, y: Column) -> Column:
        def drop_prefix(text: Column, length: int) -> Column:
            return F.substr(text, F.lit(length + 1))

        def is_transposed(x_pos: int, y_pos: int) -> Column:
            return (x.substr(1, 1) == y.substr(y_pos, 1)) & (
                x.substr(x_pos, 1) == y.substr(1, 1)
            )

        def is_single_transposition(p: Column, q: Column) -> Column:
            return let(
                _common_prefix_length(p, q),
                lambda n: F.overlay(p, F.reverse(F.substr(p, n + 1, F.lit(2))), n + 1)
                == q,
            )

        x_rest = drop_prefix(x, 2)
        y_rest = drop_prefix(y, 2)
        adjacent_distance = F.when(x_rest == y_rest, 1).when(
            (F.levenshtein(x_rest, y_rest, 1) == 1)
            | is_single_transposition(x_rest, y_rest),
            2,
        )
        # The transposed characters may also have one character inserted or deleted between them.
        has_gap = (is_transposed(2, 3) & (x_rest == drop_prefix(y, 3))) | (
            is_transposed(3, 2) & (drop_prefix(x, 3) == y_rest)
        )
        return F.coalesce(
            F.when(is_transposed(2, 2), adjacent_distance), F.when(has_gap, 2)
        )

    suffixes = let(
        _common_prefix_length(a, b),
        lambda n: F.array(F.substr(a, n + 1), F.substr(b, n + 1)),
    )
    return let(suffixes, lambda pair: distance_from_mismatch(pair[0], pair[1]))


def char_bitmask(text: Column) -> Column:
    """Encode the set of characters in a text as a bitmask. Different characters may map to the same bit."""

    def set_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char) % 63)
        )

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), set_bit)


def bitmask_distance_lower_bound(a: Column, b: Column) -> Column:
    """Return a lower bound on insertions, deletions and substitutions, given two `char_bitmask` values."""
    return F.greatest(F.bit_count(a), F.bit_count(b)) - F.bit_count(a.bitwiseAND(b))


def bounded_damerau_levenshtein(
    a: Column, b: Column, min_other_edits: Column
) -> Column:
    """Return the Damerau-Levenshtein distance if it is at most two, else null.

    Spark's `levenshtein` counts an adjacent transposition as two edits. With at most two edits, a
    transposition must be the first or the last, so both cases are checked. The check is skipped when
    `min_other_edits`, a lower bound on non-transposition edits, shows it cannot reduce the distance.
    """

    def adjust_for_transpositions(distance: Column) -> Column:
        orientations = F.array(F.array(a, b), F.array(F.reverse(a), F.reverse(b)))
        transposed_distance = F.array_min(
            F.transform(
                orientations, lambda pair: _transposition_distance(pair[0], pair[1])
            )
        )
        may_improve = distance.between(
            min_other_edits + 2, 2 * MAX_DISTANCE - min_other_edits
        )
        return F.least(
            F.when(may_improve, transposed_distance),
            F.when(distance.between(0, MAX_DISTANCE), distance),
        )

    return let(F.levenshtein(a, b, 2 * MAX_DISTANCE), adjust_for_transpositions)
