"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation
and Parquet filter pushdown where Spark allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorledger.schema import SUBTOTAL, SUM_MONEY

# A national id number: 7 to 9 ASCII digits and nothing else (\z so that a trailing newline fails).
DNI_PATTERN = r"\A[0-9]{7,9}\z"
# Licence plates: old format three letters and three digits, new format two letters, three
# digits and two letters. Letters match in either case.
OLD_PLATE_PATTERN = r"\A[A-Za-z]{3}[0-9]{3}\z"
NEW_PLATE_PATTERN = r"\A[A-Za-z]{2}[0-9]{3}[A-Za-z]{2}\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """The comparison form used for statuses, unique text, plates and surnames:
    lower-cased with trailing spaces removed (other spaces, accents and newlines count)."""
    return F.lower(F.rtrim(col_or(c)))


def rtrim_key(c: str | Column) -> Column:
    """Key for national id lookups: trailing spaces removed, everything else kept."""
    return F.rtrim(col_or(c))


def subtotal(qty: str | Column = "cantidad", price: str | Column = "precio_unit") -> Column:
    """Exact line amount, quantity times unit price, as decimal(23,2)."""
    return (col_or(qty).cast("decimal(10,0)") * col_or(price)).cast(SUBTOTAL)


def money_sum(c: str | Column) -> Column:
    """Exact sum of line amounts as decimal(38,2)."""
    return F.sum(col_or(c)).cast(SUM_MONEY)


def valid_dni(c: str | Column) -> Column:
    return col_or(c).rlike(DNI_PATTERN)


def valid_plate(c: str | Column) -> Column:
    p = F.rtrim(col_or(c))
    return p.rlike(OLD_PLATE_PATTERN) | p.rlike(NEW_PLATE_PATTERN)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp without time zone; built from text so no session zone is applied."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def age_in_years(birth: str | Column, as_of: str | dt.date | dt.datetime) -> Column:
    """Whole years between a birth date and `as_of`.

    Year difference, less one when that year's birthday is still ahead. The birthday is
    compared as month*100+day, so a 29 February birth has its birthday on 1 March in
    non-leap years (0229 sorts after 0228 and before 0301). NULL gives NULL.
    """
    b = col_or(birth)
    on = date_lit(as_of)
    ahead = (F.month(b) * 100 + F.dayofmonth(b)) > (F.month(on) * 100 + F.dayofmonth(on))
    return (F.year(on) - F.year(b) - F.when(ahead, 1).otherwise(0)).cast("int")
