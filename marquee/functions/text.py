"""Column expressions for the catalogue's raw text.

The catalogue arrives as tab-separated text where every column is a string. A
value is *missing* when it is null, empty, or the two-character marker ``\\N``.
Lists (genres, professions, known-for ids) are packed with commas.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The missing-value marker of the catalogue files: a backslash and a capital N.
MISSING_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is null, empty or the missing marker."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit(MISSING_MARKER))


def present(c: Column | str) -> Column:
    """The text itself, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def split_list(c: Column | str) -> Column:
    """Split a comma list at every comma, keeping empty elements and repeats.

    A missing list gives null, so exploding it gives no rows.
    """
    c = _col(c)
    return F.when(~is_missing(c), F.split(c, ",", -1))


def non_empty_elements(arr: Column | str) -> Column:
    """The array without empty-string elements (nulls stay null)."""
    return F.filter(_col(arr), lambda x: x != F.lit(""))


def distinct_non_empty(arr: Column | str) -> Column:
    """Distinct non-empty elements of a list, compared as exact text."""
    return F.array_distinct(non_empty_elements(arr))


# The characters with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_RUN = re.compile(f"[{re.escape(UNICODE_WHITE_SPACE)}]+")


def _split_words(text: str) -> list[str]:
    return [w for w in _WHITE_SPACE_RUN.split(text) if w]


def _normalize_text(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).casefold()


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Unicode NFKC form, then case folding (so ``Straße`` and ``STRASSE`` match)."""
    return s.map(_normalize_text)


def _name_key(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(_split_words(unicodedata.normalize("NFKC", value).casefold()))


@F.pandas_udf(T.StringType())
def name_key(s: pd.Series) -> pd.Series:
    """A person-name key: NFKC form, case-folded, white space trimmed and each
    inner run of white space (no-break space included) made one space."""
    return s.map(_name_key)


def _words(value: str | None) -> list[str] | None:
    if value is None:
        return None
    return _split_words(unicodedata.normalize("NFKC", value).casefold())


@F.pandas_udf(T.ArrayType(T.StringType()))
def folded_words(s: pd.Series) -> pd.Series:
    """Words of a display name: NFKC form, case-folded, split at runs of Unicode
    white space, empty pieces dropped. Punctuation stays part of a word."""
    return s.map(_words)
