"""Rule-based validation compiled to Spark columns and joins.

A rule set is data: for each field, whether it is required and an ordered
list of ``(rule name, failure condition)`` pairs.  Compiling it yields one
``array<struct<field, rule>>`` column holding every failure in rule order,
evaluated row-wise inside whole-stage code generation.  A NULL required
field gives only ``required``; an optional field is checked only when not
NULL.  Rules that look at other rows (``unique``, ``exists``) are turned
into boolean columns by joins first, then referenced like any other rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An email is local@domain: the local part of letters, digits and . _ % + -;
# the domain of dot-separated letter, digit and hyphen labels, the last one
# of two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+\-]+@([A-Za-z0-9\-]+\.)+[A-Za-z]{2,}$"

ERROR_TYPE = "array<struct<field:string,rule:string>>"


@dataclass
class FieldRules:
    """The checks of one field, in order; ``present`` overrides the NULL test."""

    field: str
    required: bool
    checks: list[tuple[str, Column]] = field(default_factory=list)
    present: Column | None = None

    def add(self, rule: str, fails: Column) -> "FieldRules":
        self.checks.append((rule, fails))
        return self


def too_short(col: Column | str, n: int) -> Column:
    """Byte length (UTF-8) below ``n``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c) < n


def too_long(col: Column | str, n: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c) > n


def too_early(col: Column | str, bound: str) -> Column:
    """A date or time before ``bound``, an ISO date (its midnight) or date-time."""
    c = F.col(col) if isinstance(col, str) else col
    return c < F.lit(bound).cast("timestamp_ntz")


def too_late(col: Column | str, bound: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c > F.lit(bound).cast("timestamp_ntz")


def too_few(col: Column | str, n: int) -> Column:
    """An array of under ``n`` elements."""
    c = F.col(col) if isinstance(col, str) else col
    return F.size(c) < n


def too_many(col: Column | str, n: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.size(c) > n


def not_in(col: Column | str, values: Sequence[str]) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return ~c.isin(*values)


def bad_email(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return ~c.rlike(EMAIL_PATTERN)


TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
TYPE_KINDS = ("number", "string", "date", "time", "array", "boolean")


def wrong_type(kind: Column, text: Column, expected: str) -> Column:
    """A JSON member (its kind and text) is not of the ``expected`` rule type.

    number: a JSON number or numeric text; string, array, boolean: that JSON
    kind; date: text that parses as an ISO date or date-time; time: exactly
    ``HH:mm:ss``.  Any other ``expected`` is itself an error.
    """
    from freightlens.functions.jsonbody import numeric_from
    if expected == "number":
        return ~numeric_from(kind, text)
    if expected in ("string", "array", "boolean"):
        return kind != expected
    if expected == "date":
        return (kind != "string") | F.coalesce(F.try_to_timestamp(text).isNull(), F.lit(True))
    if expected == "time":
        return (kind != "string") | ~F.coalesce(text.rlike(TIME_PATTERN), F.lit(False))
    raise ValueError(f"unknown rule type: {expected}")


def _error(field_name: str, rule: str) -> Column:
    return F.expr(f"named_struct('field', '{field_name}', 'rule', '{rule}')")


def compile_rules(rule_sets: Sequence[FieldRules]) -> Column:
    """All failures of a row as an ordered array (empty when the row passes)."""
    parts = []
    for fr in rule_sets:
        present = fr.present if fr.present is not None else F.col(fr.field).isNotNull()
        if fr.required:
            parts.append(F.when(~present, _error(fr.field, "required")))
        for rule, fails in fr.checks:
            parts.append(F.when(present & F.coalesce(fails, F.lit(False)), _error(fr.field, rule)))
    if not parts:
        return F.array().cast(ERROR_TYPE)
    return F.filter(F.array(*parts), lambda e: e.isNotNull())


def split_valid(df: DataFrame, errors: Column) -> tuple[DataFrame, DataFrame]:
    """Rows with no failure, and rows with at least one (keeping their ``errors``)."""
    marked = df.withColumn("errors", errors)
    return (marked.where(F.size("errors") == 0).drop("errors"), marked.where(F.size("errors") > 0))


def failures(df: DataFrame, key: str, errors: Column) -> DataFrame:
    """One row per failure: ``key``, ``field``, ``rule``."""
    return (df.select(F.col(key), F.explode(errors).alias("_e"))
            .select(key, F.col("_e.field").alias("field"), F.col("_e.rule").alias("rule")))


def flag_taken_by_lower_id(df: DataFrame, value: Column, flag: str, key: str = "id") -> DataFrame:
    """Add ``flag``: another row with a lower ``key`` holds the same ``value``.

    The lowest holder of each value is found with a map-side combined
    aggregate and joined back, so a value shared by very many rows does not
    gather those rows into one window partition.
    """
    from freightlens.operators.skew import skew_safe_join
    keyed = df.withColumn("_uvalue", value)
    first = (keyed.where(F.col("_uvalue").isNotNull()).groupBy(F.col("_uvalue").alias("_fvalue"))
             .agg(F.min(key).alias("_first_holder")))
    joined = skew_safe_join(keyed, first, "_uvalue", "_fvalue", "left", salt_from=key).drop("_fvalue")
    return (joined.withColumn(flag, F.coalesce(F.col("_first_holder") < F.col(key), F.lit(False)))
            .drop("_uvalue", "_first_holder"))


def flag_exists(df: DataFrame, col: str, ids: DataFrame, flag: str, id_col: str = "id",
                salt_from: str | None = None) -> DataFrame:
    """Add ``flag``: ``col`` names an id present in ``ids`` (NULL stays NULL).

    With ``salt_from`` (a column varying within a key) hot keys are salted,
    for checking a large fact against a dimension.
    """
    known = ids.select(F.col(id_col).alias("_known_id")).distinct()
    if salt_from:
        from freightlens.operators.skew import skew_safe_join
        joined = skew_safe_join(df, known, col, "_known_id", "left", salt_from=salt_from)
    else:
        joined = df.join(known, df[col] == known["_known_id"], "left")
    return (joined.withColumn(flag, F.when(F.col(col).isNotNull(), F.col("_known_id").isNotNull()))
            .drop("_known_id"))
