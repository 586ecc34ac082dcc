"""String expressions used by cleaning: ZIP codes, highway keywords and coordinate keys."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_zip_suffix(c: Column | str) -> Column:
    """Drop everything from the first hyphen: '43068-3402' gives '43068', '02134' stays."""
    return F.regexp_replace(_col(c), r"(?s)-.*", "")


def contains_any(c: Column | str, keywords: Iterable[str], whole_word: bool = False) -> Column:
    """True when the text contains any keyword, ignoring case.

    By default keywords match as plain substrings. With ``whole_word`` a keyword must stand
    between non-word characters, so 'US' no longer matches 'Houston'. Null text gives null.
    """
    words = [k.lower() for k in keywords]
    text = F.lower(_col(c))
    if whole_word:
        pattern = "|".join(
            (r"\b" if re.match(r"\w", w) else "") + re.escape(w) + (r"\b" if re.search(r"\w$", w) else "")
            for w in words
        )
        return text.rlike(pattern)
    result = None
    for w in words:
        hit = text.contains(w)
        result = hit if result is None else (result | hit)
    return result if result is not None else F.lit(False)


def decimal_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back exactly, never in E-notation.

    Spark prints values below 1e-3 or from 1e7 up in scientific form; those go through an
    exact decimal and lose their trailing zeros. At least one fractional digit is kept, so
    -84 prints as '-84.0'.
    """
    s = _col(c).cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(s.rlike("[eE]"), plain).otherwise(s)


def coordinate_key(lat: Column | str, lng: Column | str) -> Column:
    """The place key '<lat>:<lng>', unrounded; null when either part is null."""
    return F.concat(decimal_text(lat), F.lit(":"), decimal_text(lng))
