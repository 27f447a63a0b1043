"""Reading JSON request bodies with Spark's VARIANT type.

A body is parsed once into a variant; members are then read by path.  The
JSON kind of a member (missing, null, string, number, boolean, array,
object) decides validation, because a number may arrive as a JSON number or
as numeric text, and ``items`` as an array or as JSON text holding one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding white space allowed.  '12.5' and
# '1e3' are numbers; '', 'abc' and '1.234,50' are not.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def parse(body: Column | str) -> Column:
    """The body as a variant; NULL when it is not valid JSON."""
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a variant value: missing, null, string, number, boolean, array or object."""
    s = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit("missing"))
            .when(s == "VOID", F.lit("null"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number")))


def is_object(v: Column, body: Column | str) -> Column:
    """The body is one JSON object, with nothing but white space around it."""
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT") & is_complete_json(body)


def is_complete_json(body: Column | str) -> Column:
    """The text is exactly one JSON value, with nothing but white space around it.

    The parser stops after the first value and ignores what follows.  Put
    into an array and into an object, the text only parses if it is one value.
    """
    c = F.col(body) if isinstance(body, str) else body
    in_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), c, F.lit("}")))
    item = lambda i: F.try_variant_get(in_array, f"$[{i}]", "variant")
    return in_object.isNotNull() & item(0).isNotNull() & item(1).isNull()


def text(value: Column) -> Column:
    """Member as text: strings unchanged, numbers and booleans in JSON notation."""
    return F.try_variant_get(value, "$", "string")


def string_value(value: Column) -> Column:
    """Member text only when it is a JSON string."""
    return F.when(kind(value) == "string", text(value))


def _kind_sql(col: str) -> str:
    s = f"schema_of_variant(`{col}`)"
    return (f"CASE WHEN `{col}` IS NULL THEN 'missing' WHEN {s} = 'VOID' THEN 'null' "
            f"WHEN {s} = 'STRING' THEN 'string' WHEN {s} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'array' WHEN startswith({s}, 'OBJECT') THEN 'object' "
            f"ELSE 'number' END")


def with_members(df, v: str, names, prefix: str = "") -> "DataFrame":
    """Add ``<prefix>m_<name>`` (member variant), ``k_`` (JSON kind) and ``t_`` (text) columns.

    The three are added as successive projections so that each member is
    extracted once and its kind and text are computed from that column,
    keeping expression trees small.  (Same rules as :func:`kind` and
    :func:`text`, written as SQL expressions.)
    """
    df = df.withColumns({f"{prefix}m_{n}": F.expr(f"try_variant_get(`{v}`, '$.{n}', 'variant')") for n in names})
    df = df.withColumns({f"{prefix}k_{n}": F.expr(_kind_sql(f"{prefix}m_{n}")) for n in names})
    return df.withColumns({f"{prefix}t_{n}": F.expr(f"try_variant_get(`{prefix}m_{n}`, '$', 'string')")
                           for n in names})


def present_kind(k: Column) -> Column:
    """The member is there and not JSON null."""
    return ~k.isin("missing", "null")


def numeric_from(k: Column, t: Column) -> Column:
    return (k == "number") | ((k == "string") & t.rlike(NUMERIC_TEXT))


def number_from(k: Column, t: Column, dtype: str = "decimal(12,2)") -> Column:
    """Numeric value from a staged kind and text (NULL when not numeric)."""
    return F.when(numeric_from(k, t), F.trim(t).try_cast(dtype))


def string_from(k: Column, t: Column) -> Column:
    return F.when(k == "string", t)


def array_from(k: Column, m: Column, t: Column) -> Column:
    """An array member, or a string member holding a JSON array, as a variant; else NULL."""
    parsed = F.try_parse_json(t)
    return (F.when(k == "array", m)
            .when((k == "string") & F.coalesce(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit(False)),
                  parsed))


def elements(arr: Column) -> Column:
    """The elements of a variant array as ``array<variant>``."""
    return F.try_variant_get(arr, "$", "array<variant>")
