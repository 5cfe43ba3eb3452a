"""Text cleaning expressions for names, codes and categorical values.

Every function returns a native Column expression, so cleaning stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinmart.functions._util import as_col

# Everything except ASCII letters, digits and the space character is deleted. The characters are
# listed one by one: Java looks them up in one table, but tests ranges one after another for each character.
_NOT_NAME_CHAR = f"[^{string.ascii_letters}{string.digits} ]"


def tidy_text(col: str | Column) -> Column:
    """Delete all but ASCII letters, digits and spaces, trim, then title-case.

    Title case capitalises each space-separated word and lower-cases the rest.
    Accented letters and punctuation vanish (``José`` becomes ``Jos``); inner
    runs of spaces are kept. NULL stays NULL.
    """
    c = as_col(col)
    return F.initcap(F.trim(F.regexp_replace(c, _NOT_NAME_CHAR, "")))


def name_or_unknown(col: str | Column, default: str = "Unknown") -> Column:
    """``default`` for NULL, blank or ``nan`` (any case) values, else :func:`tidy_text`.

    The missing-name test looks at the raw text: a padded ``" nan "`` is not
    missing and becomes ``Nan``, and ``###`` becomes the empty string.
    """
    c = as_col(col)
    missing = c.isNull() | (F.lower(c) == "nan") | (F.trim(c) == "")
    return F.when(missing, F.lit(default)).otherwise(tidy_text(c))


def tidy_code(col: str | Column) -> Column:
    """Trim and upper-case a code, keeping its punctuation (`` i10.9 `` -> ``I10.9``)."""
    return F.upper(F.trim(as_col(col)))


# Lower-cased spellings accepted for each gender; anything else is "Other".
GENDER_SPELLINGS = {"Male": ("m", "male"), "Female": ("f", "female")}


def normalize_gender(col: str | Column, other: str = "Other") -> Column:
    """Map ``m``/``male`` to ``Male`` and ``f``/``female`` to ``Female`` ignoring case.

    Values are not trimmed, so ``" m"`` and NULL fall into ``other``.
    """
    c = F.lower(as_col(col))
    expr = None
    for label, spellings in GENDER_SPELLINGS.items():
        cond = c.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def recode(col: str | Column, mapping: dict[str, str]) -> Column:
    """Replace values that exactly match a key of ``mapping``; others pass through."""
    c = as_col(col)
    return F.coalesce(lookup(c, mapping), c)


def lookup(col: str | Column, mapping: dict[str, str]) -> Column:
    """Exact-match lookup in ``mapping``; unmatched values and NULL give NULL."""
    c = as_col(col)
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(None).cast("string")


# City codes used by the facility and patient feeds, and the full names they stand for.
CITY_CODES = {
    "A": "Ahmedabad",
    "B": "Bengaluru",
    "C": "Chennai",
    "D": "Dehradun",
    "E": "Hyderabad",
}

# State of each decoded city.
CITY_STATES = {
    "Ahmedabad": "Gujarat",
    "Bengaluru": "Karnataka",
    "Chennai": "Tamil Nadu",
    "Dehradun": "Uttarakhand",
    "Hyderabad": "Telangana",
}


def decode_city(col: str | Column) -> Column:
    """Exact, case-sensitive decoding of the single-letter city codes."""
    return recode(col, CITY_CODES)


def state_of_city(col: str | Column) -> Column:
    """State of a decoded city name; unknown cities give NULL."""
    return lookup(col, CITY_STATES)
