"""Tolerant text-to-type conversions.

Raw sources deliver every field as free text.  Each conversion first strips
Unicode white space at both ends, then accepts only one strict grammar and
turns anything else into NULL.  Spark's own ``try_cast`` is looser (it reads
``yes`` as true, ``.5`` as a number and ``2024`` as a timestamp), so every
conversion is a regular-expression guard followed by ``try_cast``.  All of it
is plain Column algebra: it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, by code point: TAB to CR, SPACE, NEXT
# LINE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD to HAIR SPACE, LINE and
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.
WHITE_SPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

MONEY = "decimal(38,9)"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends of a string (no regex: a native trim)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def normalize_label(c: Column | str) -> Column:
    """Lower-case a label after stripping white space at both ends."""
    return F.lower(strip_ws(c))


def to_decimal(c: Column | str, dtype: str = MONEY, stripped: bool = False) -> Column:
    """Optional sign, digits, optional fraction, optional exponent; else NULL.

    ``stripped`` says the input already had its white space removed.
    """
    s = _col(c) if stripped else strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(dtype))


def to_integer(c: Column | str, stripped: bool = False) -> Column:
    """Optional sign and digits only (``2.0`` is NULL); out of range is NULL."""
    s = _col(c) if stripped else strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def to_boolean(c: Column | str, stripped: bool = False) -> Column:
    """``true`` or ``false`` in any case; everything else is NULL."""
    s = F.lower(_col(c) if stripped else strip_ws(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def to_timestamp_utc(c: Column | str, stripped: bool = False) -> Column:
    """ISO date or date-time text to a timestamp; a missing offset means UTC.

    Accepted: ``YYYY-MM-DD``, optionally followed by ``T`` or a space,
    ``hh:mm:ss``, an optional fraction and an optional ``Z`` or ``±hh:mm``.
    The zone is made explicit before the cast, so the result does not depend
    on the session time zone.  Impossible dates (``2026-02-30``) give NULL.
    """
    s = _col(c) if stripped else strip_ws(c)
    # Once the grammar holds, a bare date is exactly 10 characters and a zone
    # is a trailing Z or a sign six characters from the end.
    n = F.length(s)
    zoned = s.endswith("Z") | ((n > 19) & F.substring(s, -6, 1).isin("+", "-"))
    explicit = (
        F.when(n == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(zoned, s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.when(s.rlike(TIMESTAMP_PATTERN), explicit.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    m = F.unix_micros(_col(ts))
    day = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(d), "month")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start)).cast("long")


def subtract_months(d: Column | str, n: int) -> Column:
    return F.add_months(_col(d), -n)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds elapsed, truncated toward zero."""
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (delta / F.lit(1_000_000)).cast("long")


def fractional_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds with fractions, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def start_of_next_utc_day(ts: Column | str) -> Column:
    """The instant at which the UTC day holding ``ts`` ends."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_DAY)) + F.lit(MICROS_PER_DAY))


def utc_text(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC.

    Built from the epoch microseconds, so the text never depends on the
    session time zone.
    """
    m = F.unix_micros(_col(ts))
    in_day = F.pmod(m, F.lit(MICROS_PER_DAY))
    hours = (in_day / F.lit(3_600_000_000)).cast("long")
    minutes = (F.pmod(in_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long")
    seconds = (F.pmod(in_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("long")
    micros = F.pmod(in_day, F.lit(1_000_000))
    return F.concat(
        utc_date(ts).cast("string"), F.lit(" "),
        F.lpad(hours.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(minutes.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(seconds.cast("string"), 2, "0"), F.lit("."),
        F.lpad(micros.cast("string"), 6, "0"),
    )


def utc_instant(text: str) -> Column:
    """A literal instant given as ISO text with an explicit zone."""
    return F.lit(text).cast("timestamp")
