"""Text helpers: accent folding, names, slugs, markup and contact clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish accented lower-case letters and the plain letters they fold to.
ACCENTED = "áéíóúüñ"
PLAIN = "aeiouun"

# Slug folding replaces á é í ó ú ñ ü by a e i o u n u.
SLUG_ACCENTED = "áéíóúñü"
SLUG_PLAIN = "aeiounu"


def fold(col: Column | str) -> Column:
    """Lower-case and strip Spanish accents, for search, sorting and uniqueness."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), ACCENTED, PLAIN)


def person_name(first: Column | str = "firstname", last: Column | str = "lastname") -> Column:
    """``firstname lastname`` with one space; NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def contains_folded(col: Column | str, term: str) -> Column:
    """``col`` contains ``term`` after folding both sides.

    The match is a SQL ``LIKE '%term%'``: ``%`` and ``_`` typed in the term
    keep their wildcard meaning, and backslashes are escaped.
    """
    pattern = "%" + _fold_literal(term).replace("\\", "\\\\") + "%"
    return fold(col).like(pattern)


def _fold_literal(term: str) -> str:
    table = str.maketrans(ACCENTED, PLAIN)
    return term.lower().translate(table)


def normalize_name(col: Column | str) -> Column:
    """Drop commas, lower-case, then raise each word's first letter if it is ASCII.

    Words are separated by white space, which is kept exactly as it is, so
    ``'PÉREZ, ángel'`` gives ``'Pérez ángel'``.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(F.regexp_replace(c, ",", ""))
    chars = F.split(lowered, "")
    raised = F.transform(
        chars,
        lambda ch, i: F.when(
            ((i == 0) | F.element_at(chars, i).rlike(r"^\s$")) & ch.rlike("^[a-z]$"),
            F.upper(ch)).otherwise(ch))
    return F.when(c.isNotNull(), F.array_join(raised, ""))


def slug(col: Column | str) -> Column:
    """URL-safe key: lower, fold accents, non-alphanumerics to single hyphens, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    folded = F.translate(F.lower(c), SLUG_ACCENTED, SLUG_PLAIN)
    hyphenated = F.regexp_replace(folded, "[^a-z0-9]+", "-")
    return F.regexp_replace(hyphenated, "^-+|-+$", "")


def strip_tags(col: Column | str) -> Column:
    """Remove each ``<`` up to the next ``>``; an unclosed ``<`` removes the rest."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "<[^>]*>?", "")


def escape_html(col: Column | str) -> Column:
    """Escape ``& < > " '`` as HTML entities, ``&`` first."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return F.replace(c, F.lit("'"), F.lit("&#039;"))


def format_phone(col: Column | str) -> Column:
    """Keep digits; exactly ten digits become ``(ddd) ddd-dddd``."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) == 10,
                  F.regexp_replace(digits, r"^(\d{3})(\d{3})(\d{4})$", "($1) $2-$3")
                  ).otherwise(digits)


def number_chars(col: Column | str) -> Column:
    """Keep only digits, ``+`` and ``-``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9+\-]", "")
