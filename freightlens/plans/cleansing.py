"""Cleansing jobs over whole tables: names, contacts, free text, slugs and format audits.

All of them are narrow column expressions (no shuffle) except the audit,
which is one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions import jsonbody
from freightlens.functions.text import escape_html, format_phone, normalize_name, number_chars, slug, strip_tags
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.sources.tables import Tables


def normalize_names(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Staff names with commas dropped, lower case and ASCII word initials raised."""
    return t.users.select("id", normalize_name("firstname").alias("firstname"),
                          normalize_name("lastname").alias("lastname"))


def normalize_contacts(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Client phones as ``(ddd) ddd-dddd`` when ten digits (else bare digits); tax ids cleaned."""
    return t.clients.select("id", format_phone("phone").alias("phone"),
                            format_phone("contact_phone").alias("contact_phone"),
                            number_chars("tax_id").alias("tax_id"))


def sanitize_text(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Shipment comments with tags stripped and HTML special characters escaped."""
    s = t.shipments.where(F.col("comments").isNotNull())
    return s.select("id", escape_html(strip_tags("comments")).alias("comments"))


def derive_slugs(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """A URL-safe key per client from its business name."""
    return t.clients.select("id", "business_name", slug("business_name").alias("slug"))


def is_calendar_date(text: F.Column) -> F.Column:
    """``yyyy-MM-dd`` text naming a real date that formats back to the same text."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.coalesce(F.date_format(parsed, "yyyy-MM-dd") == text, F.lit(False))


def is_canonical_base64(text: F.Column) -> F.Column:
    """Text that decodes as base64 and encodes back to the same text (line breaks ignored)."""
    decoded = F.try_to_binary(text, F.lit("base64"))
    again = F.regexp_replace(F.base64(decoded), r"[\r\n]", "")
    return F.coalesce(decoded.isNotNull() & (again == text), F.lit(False))


# Format checks by kind: a column value passes when the check holds.
FORMAT_CHECKS = {
    "json": lambda c: jsonbody.is_complete_json(c),
    "date": lambda c: is_calendar_date(c),
    "base64": lambda c: is_canonical_base64(c),
}


def format_audit(df: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Per ``(column, check)``: non-NULL values examined and values failing, in one aggregate."""
    aggs = []
    for i, (col, kind) in enumerate(checks):
        value = F.col(col)
        aggs.append(F.count(value).alias(f"_c{i}"))
        aggs.append(F.count_if(value.isNotNull() & ~FORMAT_CHECKS[kind](value)).alias(f"_i{i}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(k).alias("check"), F.col(f"_c{i}").cast("long").alias("checked"),
                     F.col(f"_i{i}").cast("long").alias("invalid")) for i, (c, k) in enumerate(checks)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def audit_formats(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Stored request values failing a format check, per (column, check).

    Every stored row counts, repeats included: whether the body is one
    complete JSON text, and for bodies that are objects with ``issue_date``
    or ``due_date`` strings, whether each is a real ``yyyy-MM-dd`` date.
    """
    r = t.change_requests.select("body")
    v = jsonbody.parse("body")
    obj = jsonbody.is_object(v, "body")
    aggs = [F.count(F.lit(1)).alias("body_checked"),
            F.count_if(~jsonbody.is_complete_json("body")).alias("body_invalid")]
    for name in ("issue_date", "due_date"):
        value = jsonbody.string_value(jsonbody.member(v, name))
        has = obj & value.isNotNull()
        aggs.append(F.count_if(has).alias(f"{name}_checked"))
        aggs.append(F.count_if(has & ~is_calendar_date(value)).alias(f"{name}_invalid"))
    one = r.agg(*aggs)
    checks = (("body", "json"), ("issue_date", "date"), ("due_date", "date"))
    rows = [F.struct(F.lit(c).alias("column"), F.lit(k).alias("check"),
                     F.col(f"{c}_checked").cast("long").alias("checked"),
                     F.col(f"{c}_invalid").cast("long").alias("invalid")) for c, k in checks]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


normalize_names_job = as_job(normalize_names)
normalize_contacts_job = as_job(normalize_contacts)
sanitize_text_job = as_job(sanitize_text)
derive_slugs_job = as_job(derive_slugs)
audit_formats_job = as_job(audit_formats)
