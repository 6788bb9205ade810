"""Column expressions that turn raw text fields into typed values.

Every parser returns NULL for text it cannot read instead of failing the job,
and each has a matching ``*_is_malformed`` predicate so that strict runs can
reject the input up front.  All of them are built from Spark's own functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number, surrounding white space allowed: digits with an optional
# fractional part, or a bare fraction.  No exponent, no infinity or NaN.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_integer(text: ColumnOrName, separator: str = ":") -> Column:
    """Integer read from the text before the first ``separator``.

    Without a separator the whole text is read. ``'17:30'`` gives 17,
    ``'1730'`` gives 1730, ``'0005'`` gives 5, ``' 8:05'`` gives 8, while
    ``'xx:10'``, ``'17h05'``, ``'1.5'`` and values beyond the integer range give
    NULL.  Spark's integer cast accepts exactly an optionally signed run of ASCII
    digits with surrounding white space, so no regular expression is needed.
    """
    return F.substring_index(_col(text), separator, 1).try_cast("int")


def leading_integer_is_malformed(text: ColumnOrName, separator: str = ":") -> Column:
    """True where the text is present but :func:`leading_integer` cannot read it."""
    return _col(text).isNotNull() & leading_integer(text, separator).isNull()


def decimal_comma(text: ColumnOrName) -> Column:
    """Decimal number written with a comma (or a point) as decimal mark; NULL if unreadable."""
    normalised = F.translate(_col(text), ",", ".")
    return F.when(normalised.rlike(DECIMAL_PATTERN), normalised.try_cast("double"))


def decimal_comma_is_malformed(text: ColumnOrName) -> Column:
    return _col(text).isNotNull() & decimal_comma(text).isNull()


def calendar_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Date of the given parts; NULL if a part is NULL or the day does not exist.

    ``make_date`` raises on 30 February under ANSI mode; ``try_make_timestamp_ntz``
    returns NULL instead, once the year is inside the range it accepts.
    """
    y, m, d = _col(year), _col(month), _col(day)
    zero = F.lit(0)
    stamp = F.try_make_timestamp_ntz(y, m, d, zero, zero, zero)
    return F.when(y.between(1, 9999), stamp.cast("date"))


def calendar_date_is_malformed(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """True where a date part is missing or the parts name no calendar day."""
    return calendar_date(year, month, day).isNull()
