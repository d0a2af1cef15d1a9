"""Scalar column helpers.

All of them are compositions of built-in Spark expressions, so they run inside
whole-stage code generation and never fail a job on bad input (``try_*`` forms).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, as used in calendar dimensions.
ENGLISH_MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English weekday names, Monday first (ISO-8601 day 1 to 7).
ENGLISH_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]+)?(Z|\+00:00)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once_per_row(expr: Column) -> Column:
    """``expr`` as a generated column, so that it is evaluated exactly once per row.

    The optimizer pushes filters below projections by copying the projected
    expressions into them; for an expensive expression (parsing JSON or a CSV line)
    every filter on a derived field would parse again. A generator output cannot be
    copied that way. Use it in ``select`` (one generator per select); every input
    row yields exactly one output row, NULL included.
    """
    return F.explode(F.array(expr))


def iso_utc_timestamp(text: Column | str) -> Column:
    """ISO-8601 text read as UTC, or NULL.

    Accepts ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional fraction
    (kept to the microsecond) and then ``Z``, ``+00:00`` or nothing. Impossible
    dates and any other text give NULL. The fields are taken by position once the
    shape is checked and assembled in UTC, so the result does not depend on the
    session time zone.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    seconds = F.regexp_extract(t, r"^.{17}([0-9]{2}(\.[0-9]{1,6})?)", 1).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds,
                                 F.lit("UTC"))
    return F.when(t.rlike(_ISO_TS), stamp)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def trimmed(text: Column | str) -> Column:
    """Text without white space of any kind (tabs and line breaks too) around it."""
    return F.regexp_extract(_col(text), r"(?Us)^\s*+(.*?)\s*+\z", 1)


def strict_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text (surrounding white space ignored) that exists in the calendar, else NULL."""
    t = trimmed(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def utc_text_timestamp(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in a fixed pattern read as UTC, independent of the session zone; NULL if it does not parse."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def is_integer_text(text: Column | str, bits: int = 64) -> Column:
    """True when the text is a base-10 integer (optional leading minus) that fits in ``bits``."""
    t = _col(text)
    target = "bigint" if bits == 64 else "int"
    return F.coalesce(t.rlike(r"^-?[0-9]+$") & t.try_cast(target).isNotNull(), F.lit(False))


def is_decimal_text(text: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``-12``, ``3.5`` or ``.25``."""
    t = _col(text)
    return F.coalesce(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Double quotient; NULL for a zero or NULL divisor or an operand that is not a number."""
    a = _col(numerator).try_cast("double")
    b = _col(denominator).try_cast("double")
    return F.try_divide(a, F.when(b != 0, b))


def round_half_up(value: Column | str, places: int = 2, precision: int = 18) -> Column:
    """Round half away from zero, exactly, in decimal arithmetic.

    Doubles are widened to a decimal first so that 1.005 rounds to 1.01 and the
    result is independent of binary representation noise.
    """
    v = _col(value).cast("double").cast(f"decimal({precision + 10},{places + 8})")
    return F.round(v, places).cast(f"decimal({precision},{places})")


def weekday_name(date: Column | str) -> Column:
    """English weekday name of a date, independent of locale settings."""
    names = F.array(*[F.lit(n) for n in ENGLISH_WEEKDAYS])
    iso_day = F.weekday(_col(date))  # 0 = Monday
    return F.element_at(names, iso_day + 1)


def month_name(date: Column | str) -> Column:
    """English month name of a date."""
    names = F.array(*[F.lit(n) for n in ENGLISH_MONTHS])
    return F.element_at(names, F.month(_col(date)))


def lookup(code: Column | str, mapping: dict, default=None) -> Column:
    """Translate a code through a small literal mapping, with a default for unknown codes."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.try_element_at(F.create_map(*pairs), _col(code))
    return found if default is None else F.coalesce(found, F.lit(default))
