"""Scalar column expressions.

All of these build JVM-side Catalyst expressions, so they stay inside whole-stage code
generation. Parsing is strict and total: a value that does not have the expected shape
becomes null instead of failing the job, which also keeps them safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters at or below U+0020 (space and the ASCII control characters) are what
# Java's String.trim removes; hand-split numbers are trimmed of exactly these.
_CONTROL_OR_SPACE_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_INTEGRAL = r"^[+-]?[0-9]+\z"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: ColumnOrName) -> Column:
    """Remove leading and trailing characters at or below U+0020 (spaces, tabs, ...)."""
    return F.regexp_replace(_col(c), _CONTROL_OR_SPACE_EDGES, "")


def is_integral(c: ColumnOrName) -> Column:
    """True when the string is an optional sign followed by ASCII digits."""
    return _col(c).rlike(_INTEGRAL)


def parse_long(c: ColumnOrName, trim: bool = True) -> Column:
    """String to long when it is a sign and digits within range, else null."""
    s = trim_control(c) if trim else _col(c)
    return F.when(s.rlike(_INTEGRAL), s.try_cast("bigint"))


def parse_int(c: ColumnOrName, trim: bool = True) -> Column:
    """String to int when it is a sign and digits within int range, else null."""
    s = trim_control(c) if trim else _col(c)
    return F.when(s.rlike(_INTEGRAL), s.try_cast("int"))


def parse_double(c: ColumnOrName, trim: bool = False) -> Column:
    """String to double when it is a decimal number (optional exponent), else null.

    Words such as ``NaN`` or ``Infinity`` and anything with inner white space are
    rejected. With ``trim`` the number may be surrounded by characters at or below
    U+0020.
    """
    edge = r"[\x00-\x20]*" if trim else ""  # the cast passes over these itself
    return F.when(_col(c).rlike(rf"^{edge}{_DECIMAL}{edge}\z"), _col(c).try_cast("double"))


def is_blank(c: ColumnOrName) -> Column:
    """True for an empty line or one made only of characters at or below U+0020."""
    return ~_col(c).rlike(r"[^\x00-\x20]")


# Unicode White_Space: the separators (Zs, Zl, Zp) plus tab, line feed, vertical tab,
# form feed, carriage return and next line.
UNICODE_SPACE = r"[\p{Z}\t\n\x0B\f\r\x{85}]"


def trim_unicode(c: ColumnOrName) -> Column:
    """Strip leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def is_white(c: ColumnOrName) -> Column:
    """True for an empty string or one made only of (Unicode) white space."""
    return _col(c).rlike(f"^{UNICODE_SPACE}*$")


def empty_to_null(c: ColumnOrName) -> Column:
    col = _col(c)
    return F.when(col != F.lit(""), col)


def field(arr: ColumnOrName, pos: int) -> Column:
    """1-based element of a split array, null when the array is shorter."""
    return F.get(_col(arr), pos - 1)


# Element-wise arithmetic on numeric columns. Null operands give null.
def add(x: ColumnOrName, y: ColumnOrName) -> Column:
    return _col(x) + _col(y)


def subtract(x: ColumnOrName, y: ColumnOrName) -> Column:
    return _col(x) - _col(y)


def scale(x: ColumnOrName, s: float | Column) -> Column:
    return _col(x) * (s if isinstance(s, Column) else F.lit(float(s)))


def divide(x: ColumnOrName, s: float | Column) -> Column:
    """x / s; null (not an error) when s is 0."""
    return F.try_divide(_col(x), s if isinstance(s, Column) else F.lit(float(s)))


def shift(x: ColumnOrName, s: float | Column) -> Column:
    return _col(x) + (s if isinstance(s, Column) else F.lit(float(s)))


def scalar_minus(s: float | Column, x: ColumnOrName) -> Column:
    return (s if isinstance(s, Column) else F.lit(float(s))) - _col(x)


def clamp_unit(r: ColumnOrName) -> Column:
    """Clamp a correlation to [-1, 1]; null stays null (unlike least/greatest)."""
    c = _col(r)
    return F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)


def correlation_angle(r: ColumnOrName) -> Column:
    """Angle in degrees whose cosine is the correlation r (clamped to [-1, 1])."""
    return F.degrees(F.acos(clamp_unit(r)))


def box_volume(width: ColumnOrName, height: ColumnOrName, depth: ColumnOrName) -> Column:
    """Width times height times depth; null when any factor is null."""
    return _col(width) * _col(height) * _col(depth)


def code_point_length(s: ColumnOrName) -> Column:
    """Number of Unicode code points (an emoji counts once), null for null."""
    return F.length(_col(s))


def datetime_label(date: ColumnOrName, time: ColumnOrName, tz: ColumnOrName) -> Column:
    """``date time tz`` joined by single spaces; a null part is written as ``null``."""
    return F.format_string("%s %s %s", _col(date), _col(time), _col(tz))
