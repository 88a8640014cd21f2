"""Tests of a time of day against lists of clock ranges held as text.

Both tests run as JVM expressions, never calling Python per row.  A range
list given as a parameter becomes plain comparisons inside whole-stage
codegen; range texts held per row are split and tested with the ``exists``
higher-order function, which Spark evaluates interpreted but still in the
JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column, as_value

# One range written HHhMM-HHhMM, for example 06h00-08h15; ``\z`` is the very end
# of the text (``$`` would also accept a trailing line break).
H_RANGE_BODY = r"([01][0-9]|2[0-3])h([0-5][0-9])-([01][0-9]|2[0-3])h([0-5][0-9])"
H_RANGE = "^" + H_RANGE_BODY + r"\z"
# One range written HH:MM-HH:MM inside free text, for example 09:00-12:00.
COLON_RANGE = r"([0-9]{2}):([0-9]{2})-([0-9]{2}):([0-9]{2})"


def _bounds(piece: Column, pattern: str, unit: int):
    """Start and end of one range piece, counted in ``unit`` per minute."""

    def grab(i: int) -> Column:
        return F.regexp_extract(piece, pattern, i).cast("int")

    start = (grab(1) * 60 + grab(2)) * unit
    end = (grab(3) * 60 + grab(4)) * unit
    return start, end


def literal_range_bounds(ranges: str, sep: str = ";", first_only: bool = False) -> list[tuple[int, int]]:
    """Valid ``(start, end)`` second bounds of a range-list parameter.

    Uses the same pattern as the per-row test; malformed pieces are dropped
    and reversed ones kept (they can never match).
    """
    pieces = ranges.split(sep)
    if first_only:
        pieces = pieces[:1]
    bounds = []
    for piece in pieces:
        m = re.fullmatch(H_RANGE_BODY, piece)
        if m:
            h1, m1, h2, m2 = (int(g) for g in m.groups())
            bounds.append(((h1 * 60 + m1) * 60, (h2 * 60 + m2) * 60))
    return bounds


def in_time_ranges(second_of_day, ranges, sep: str = ";", first_only: bool = False) -> Column:
    """True when a second of the day lies in any ``HHhMM-HHhMM`` range of ``ranges``.

    Both ends are inclusive at second precision (range ends are at :00
    seconds).  A reversed or malformed range never matches; a null time or
    null range list gives null.  ``first_only`` tests only the first range.

    A range list given as a Python string is a parameter of the job: it is
    checked once and becomes plain comparisons in the generated code.  A
    Column of range texts (one list per row) is split and matched per row.
    """
    t = as_column(second_of_day)
    if isinstance(ranges, str):
        hit = F.lit(False)
        for start, end in literal_range_bounds(ranges, sep, first_only):
            hit = hit | ((t >= start) & (t <= end))
        return F.when(t.isNotNull(), hit)
    pieces = F.split(as_value(ranges), re.escape(sep))
    if first_only:
        pieces = F.slice(pieces, 1, 1)

    def piece_hit(piece: Column) -> Column:
        start, end = _bounds(piece, H_RANGE, 60)
        return piece.rlike(H_RANGE) & (start <= t) & (t <= end)

    return F.when(t.isNotNull(), F.exists(pieces, piece_hit))


def open_in_hours(hours_text, minute, first_only: bool = False) -> Column:
    """Whether a minute of the day falls in opening hours written as free text.

    ``closed`` (any case, outer spaces ignored) is false; otherwise every
    ``HH:MM-HH:MM`` written without spaces is a range, inclusive at minute
    precision.  Invalid times and reversed ranges never match, a text without
    ranges is false, and a null text is null.
    """
    text, m = as_column(hours_text), as_column(minute)
    ranges = F.regexp_extract_all(text, F.lit(COLON_RANGE), 0)
    if first_only:
        ranges = F.slice(ranges, 1, 1)

    def hit(piece: Column) -> Column:
        def grab(i: int) -> Column:
            return F.regexp_extract(piece, COLON_RANGE, i).cast("int")

        valid = (grab(1) <= 23) & (grab(2) <= 59) & (grab(3) <= 23) & (grab(4) <= 59)
        start, end = _bounds(piece, COLON_RANGE, 1)
        return valid & (start <= m) & (m <= end)

    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(F.lower(F.trim(text)) == "closed", F.lit(False))
        .otherwise(F.exists(ranges, hit))
    )
