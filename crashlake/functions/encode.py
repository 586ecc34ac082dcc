"""Encoding expressions: two-valued text and booleans to 0/1, numeric casts, argmax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_flag(c: Column | str, one: str, zero: str) -> Column:
    """1 for exactly ``one``, 0 for exactly ``zero``, null for any other text."""
    t = _col(c)
    return F.when(t == F.lit(one), F.lit(1)).when(t == F.lit(zero), F.lit(0)).cast("int")


def flag_to_int(c: Column | str, is_boolean: bool) -> Column:
    """A flag as 0/1: booleans directly, text 'True'/'False' by exact match."""
    if is_boolean:
        return _col(c).cast("int")
    return text_flag(c, "True", "False")


def to_int(c: Column | str) -> Column:
    """Number or numeric text to an integer, truncating toward zero ('2.0' and 2.7 give 2)."""
    return _col(c).try_cast("double").cast("int")


def argmax(arr: Column | str) -> Column:
    """Zero-based position of the first largest element of a numeric array."""
    a = _col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def id_number_divisible(c: Column | str, divisor: int = 4) -> Column:
    """True when the digits after 'A-' in an ID, read as an integer, are divisible by ``divisor``.

    Only the last two digits decide divisibility by 4 (100 is a multiple of 4), so IDs of any
    length are handled without overflow. Divisors other than 1, 2, 4, 5, 10, 20, 25, 50 and 100
    use the whole number as a decimal.
    """
    digits = F.regexp_extract(_col(c), r"^A-(\d+)$", 1)
    if 100 % divisor == 0:
        tail = F.substring(F.concat(F.lit("0"), digits), -2, 2).try_cast("int")
        return F.when(digits != "", (tail % divisor) == 0)
    return F.when(digits != "", (digits.try_cast("decimal(38,0)") % divisor) == 0)


def shift_label(c: Column | str, offset: int = -1) -> Column:
    """Severity 1-4 to class 0-3 (and back with ``offset=1``)."""
    return (_col(c) + F.lit(offset)).cast("int")


def one_hot_label(c: Column | str, num_classes: int = 4) -> Column:
    """Class index to an indicator array of ``num_classes`` doubles."""
    k = _col(c)
    return F.array(*[(k == F.lit(i)).cast("double") for i in range(num_classes)])
