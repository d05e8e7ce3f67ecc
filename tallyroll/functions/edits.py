"""Join keys for strings within edit distance ``max_dist``.

A pair may share several segments or deletion variants. These functions choose a canonical one using only the
two strings, so a join on all of them can emit each pair exactly once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.text import within_edit_distance


def segment_placements(max_dist: int) -> list[tuple[int, int]]:
    """Return the possible ``(index, shift)`` placements of an unedited segment among ``max_dist + 1`` segments.

    On each side of that segment there are at most as many edits as segments. Unshifted placements come first.
    """
    shifts = sorted(range(-max_dist, max_dist + 1), key=abs)
    placements = [(index, shift) for shift in shifts for index in range(max_dist + 1)]
    return [
        (index, shift)
        for index, shift in placements
        if abs(shift) <= min(index, max_dist - index)
    ]


def segment_width(length: Column, max_dist: int) -> Column:
    return (length / (max_dist + 1)).cast("int")


def locate_segment(
    text: Column, width: Column, placement: Column, max_dist: int
) -> tuple[Column, Column]:
    """Return the segment's index and start position in ``text``, given an index into ``segment_placements``."""
    index, shift = (
        F.lit(list(values))[placement]
        for values in zip(*segment_placements(max_dist), strict=True)
    )
    from_start = width * index
    from_end = F.length(text) - width * (max_dist + 1 - index)
    return (
        index,
        F.when(2 * index <= max_dist, from_start).otherwise(from_end) + shift + 1,
    )


def is_first_matching_placement(
    placement: Column, probe: Column, indexed: Column, max_dist: int
) -> Column:
    """Check whether ``placement`` is the first with equal segments and remainders within ``max_dist`` edits."""
    width = segment_width(F.length(indexed), max_dist)

    def matches_at(placement: Column) -> Column:
        segment_index, probe_start = locate_segment(probe, width, placement, max_dist)
        _, indexed_start = locate_segment(indexed, width, segment_index, max_dist)
        remainders = F.overlay(probe, F.lit(""), probe_start, width), F.overlay(
            indexed, F.lit(""), indexed_start, width
        )
        is_equal = F.substring(probe, probe_start, width) == F.substring(
            indexed, indexed_start, width
        )
        # Removing a common prefix or suffix does not change the edit distance.
        return is_equal & (
            segment_index.isin(0, max_dist)
            | within_edit_distance(*remainders, max_dist)
        )

    return F.forall(
        F.sequence(F.lit(0), placement), lambda i: matches_at(i) == (i == placement)
    )


def unedited_characters(first: Column, second: Column, max_dist: int) -> Column:
    """Return the characters left unchanged by a deterministic edit script from ``first`` to ``second``.

    At each mismatch, the script tries substitution, deletion and insertion in that order, and applies the
    first that leaves the suffixes within the remaining edit budget.
    """

    def make_state(matched: Column, first: Column, second: Column) -> Column:
        return F.struct(
            matched.alias("kept"), first.alias("first"), second.alias("second")
        )

    def apply_next_edit(acc: Column, edit_count: Column) -> Column:
        def extend_prefix(prefix_len: Column, power: Column) -> Column:
            next_len = prefix_len + F.call_function("shiftleft", F.lit(1), power)
            return F.when(
                F.left(acc["first"], next_len) == F.left(acc["second"], next_len),
                next_len,
            ).otherwise(prefix_len)

        def edit_after_prefix(prefix_len: Column) -> Column:
            matched = F.concat(acc["kept"], F.left(acc["first"], prefix_len))
            replaced, deleted, inserted = (
                (
                    F.substr(acc["first"], prefix_len + first_offset),
                    F.substr(acc["second"], prefix_len + second_offset),
                )
                for first_offset, second_offset in ((2, 2), (2, 1), (1, 2))
            )
            can_replace, can_delete = (
                F.call_function("levenshtein", *suffixes, max_dist - edit_count) >= 0
                for suffixes in (replaced, deleted)
            )
            next_state = F.when(can_replace, make_state(matched, *replaced)).when(
                can_delete, make_state(matched, *deleted)
            )
            return next_state.otherwise(make_state(matched, *inserted))

        powers = F.sequence(F.log2(F.length(acc["first"]) + 1).cast("int"), F.lit(0))
        return F.aggregate(powers, F.lit(0), extend_prefix, edit_after_prefix)

    edit_counts = F.lit(list(range(1, max_dist + 1))).cast("array<int>")
    initial_state = make_state(F.lit(""), first, second)
    return F.aggregate(
        edit_counts,
        initial_state,
        apply_next_edit,
        lambda acc: F.concat(acc["kept"], acc["first"]),
    )
