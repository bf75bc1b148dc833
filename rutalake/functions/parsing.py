"""Column expressions that turn exported text into typed values.

Every function here returns a Spark ``Column`` built from built-in
expressions, so parsing stays inside whole-stage code generation and never
fails a job: text that does not match a rule becomes NULL, with ANSI mode on
or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal or exponent notation, optional sign, optional
# surrounding white space: "12", "-3.50", ".5", "1.5e3", " 105.38 ".
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# An order time: date, optional time after a space or "T", optional zone
# offset that is dropped without shifting the clock time.
_DATE = r"(\d{4}-\d{2}-\d{2})"
_CLOCK = r"(?:[ T](\d{2}:\d{2}:\d{2}))?"
_OFFSET = r"(?:[+-]\d{2}:\d{2})?"
_OFFSET_OR_Z = r"(?:Z|[+-]\d{2}:\d{2})?"
TIMESTAMP_TEXT = r"^\s*" + _DATE + _CLOCK + _OFFSET + r"\s*$"
TIMESTAMP_TEXT_Z = r"^\s*" + _DATE + _CLOCK + _OFFSET_OR_Z + r"\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_number_text(c: Column | str) -> Column:
    """True when the text is a number by :data:`NUMBER_TEXT`; NULL for NULL."""
    return _col(c).rlike(NUMBER_TEXT)


def parse_number(c: Column | str) -> Column:
    """Text to double by :data:`NUMBER_TEXT`; anything else, or a number beyond a double, gives NULL."""
    c = _col(c)
    number = F.when(c.rlike(NUMBER_TEXT), strip_space(c).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_timestamp(c: Column | str, allow_z: bool = False) -> Column:
    """Text to ``timestamp_ntz``.

    Accepted: ``yyyy-MM-dd HH:mm:ss``, the same with ``T``, and a bare
    ``yyyy-MM-dd`` (midnight), each optionally followed by a ``+HH:mm`` /
    ``-HH:mm`` offset (or ``Z`` when ``allow_z``) that is dropped.  Impossible
    dates and every other text give NULL.
    """
    c = _col(c)
    pattern = TIMESTAMP_TEXT_Z if allow_z else TIMESTAMP_TEXT
    day = F.regexp_extract(c, pattern, 1)
    clock = F.regexp_extract(c, pattern, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(c.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Number text to ``decimal(precision, scale)``, rounded half away from zero.

    Text that is not a number, or a value out of range, gives NULL.
    """
    c = _col(c)
    exact = strip_space(c).try_cast(f"decimal(38,{min(scale + 12, 38 - 1)})")
    return F.when(c.rlike(NUMBER_TEXT), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))
