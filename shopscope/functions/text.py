"""Cleaning of category and country spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight product category names, in their canonical spelling.
KNOWN_CATEGORIES = [
    "Electronics",
    "Fashion",
    "Home & Garden",
    "Books & Media",
    "Health & Beauty",
    "Sports",
    "Toys & Games",
    "Grocery",
]

UNKNOWN_CATEGORY = "UNKNOWN"

# Country aliases: lower-case spelling -> canonical country name.
COUNTRY_ALIASES = {
    "usa": "United States",
    "u.s.": "United States",
    "united states": "United States",
    "uk": "United Kingdom",
    "u.k.": "United Kingdom",
    "united kingdom": "United Kingdom",
    "deutschland": "Germany",
    "germany": "Germany",
}

# Leading or trailing white space (spaces, tabs, line breaks).
_OUTER_SPACE = r"^\s+|\s+$"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def clean_category(col: Column) -> Column:
    """Trimmed category with the canonical spelling of a known name.

    A value equal to a known category ignoring case takes that spelling;
    other values stay trimmed as they are; null becomes ``UNKNOWN``.  The
    known names are one small map literal looked up by the lower-cased value.
    """
    trimmed = trim_space(col)
    canonical = F.create_map(*[x for name in KNOWN_CATEGORIES for x in (F.lit(name.lower()), F.lit(name))])
    return F.coalesce(F.try_element_at(canonical, F.lower(trimmed)), trimmed, F.lit(UNKNOWN_CATEGORY))


def clean_country(col: Column) -> Column:
    """One spelling per country: known aliases mapped, others title-cased.

    The value is trimmed; if it equals a known alias ignoring case it takes the
    canonical name, otherwise each space-separated word gets an upper-case
    first letter and lower-case rest.  Null stays null.
    """
    trimmed = trim_space(col)
    lowered = F.lower(trimmed)
    expr = None
    for alias, name in COUNTRY_ALIASES.items():
        cond = lowered == F.lit(alias)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.initcap(trimmed))


def char_length(col: Column) -> Column:
    """Length in characters (not bytes)."""
    return F.char_length(col)
