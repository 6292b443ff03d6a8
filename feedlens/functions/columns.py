"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(column: str, *, floating: bool = False) -> Column:
    """True when a cell counts as missing: NULL, or NaN for a floating column.

    An empty string is a present value.
    """
    c = F.col(column)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, deciding on its exact binary value.

    Halfway cases that are exactly representable (1/32 = 0.03125) go to the even
    digit; values a hair above or below a decimal midpoint go to the nearer
    side, as Python's ``round`` does. ``format_number`` formats with the exact
    binary value and half-even rounding; the one midpoint it misjudges,
    5 * 10^-(places+1) itself, is mapped explicitly.
    """
    pattern = "0." + "0" * places
    text = F.call_function("format_number", x, F.lit(pattern))
    rounded = text.cast("double")
    edge = 5.0 * 10.0 ** -(places + 1)
    unit = 10.0 ** -places
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.abs(x) == F.lit(edge), F.signum(x) * F.lit(unit))
        .otherwise(rounded)
    )


def lenient_timestamp(text: Column) -> Column:
    """Parse ISO 8601 date-and-time text to a UTC timestamp, NULL when it is not one.

    Accepts ``T`` or a space between date and time, an optional fraction and an
    optional ``Z`` or ``+00:00``; text without zone is read as UTC (the session
    clock). A bare date, another offset or free text is not a timestamp.
    """
    shape = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?$"
    return F.when(text.rlike(shape), text.try_cast("timestamp"))


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, by the strict rules of JSON; NULL for NULL.

    Spark's JSON functions accept single quotes and raw control characters,
    and all of its parsers stop after the first value. The text is therefore
    parsed strictly as the first element of an array with a known second one,
    which is only found there if nothing else follows the object. If keys are
    repeated, the last one counts (see ``session.prepare``).
    """
    end = "end of the object"
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{end}"]')))
    alone = F.coalesce(F.try_variant_get(pair, "$[1]", "string") == end, F.lit(False))
    return F.when(text.isNotNull(), text.rlike(r"^[ \t\r\n]*\{") & alone)


def json_keys(text: Column, known: Sequence[str] = ()) -> Column:
    """Top-level keys outside ``known`` of a text that is exactly one JSON object; NULL for anything else.

    With ``known`` keys, a text that has no others is NULL too, so that only the rest is parsed strictly.
    """
    keys = F.json_object_keys(text)
    if not known:
        return F.when(is_json_object(text), keys)
    others = F.array_except(keys, F.array(*[F.lit(k) for k in known]))
    return F.when(F.size(others) > 0, F.when(is_json_object(text), others))
