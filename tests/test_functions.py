"""Column helpers on single values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.functions.numeric import half_up_ratio, pct
from freightlens.functions.text import (escape_html, fold, format_phone, normalize_name, number_chars,
                                        slug, strip_tags)
from freightlens.operators.filters import default_period, months_before


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col(F.col("v")).alias("r")).collect()[0].r


def test_exact_half_up_percentage(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r.p for r in df.select(pct(F.col("a"), F.col("b"), 2, 6).alias("p")).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00"), None]


def test_money_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3)],
                               "m decimal(22,2), n long")
    got = [r.q for r in df.select(half_up_ratio(F.col("m"), F.col("n"), 2, 14, num_places=2).alias("q")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33")]


@pytest.mark.parametrize("raw,want", [("PÉREZ, ángel", "Pérez ángel"), ("de la fuente", "De La Fuente"),
                                      ("ana  maría\tlópez", "Ana  María\tLópez"), (None, None),
                                      ("Ángel", "ángel")])
def test_normalize_name(spark, raw, want):
    assert one(spark, normalize_name, raw) == want
    if want is not None:
        assert one(spark, normalize_name, want) == want


@pytest.mark.parametrize("raw,want", [("555-123-4567", "(555) 123-4567"), ("+1 555 123 4567", "15551234567"),
                                      ("", ""), (None, None)])
def test_format_phone(spark, raw, want):
    assert one(spark, format_phone, raw) == want


def test_number_chars(spark):
    assert one(spark, number_chars, "30-1234 567/8+") == "30-12345678+"


def test_slug(spark):
    assert one(spark, slug, "¡Envío Ñandú #2!") == "envio-nandu-2"


@pytest.mark.parametrize("raw,want", [
    ("<b>Urgente</b>", "Urgente"),
    ("a < b", "a "),
    ("Tom & \"Jerry\" 'x'", "Tom &amp; &quot;Jerry&quot; &#039;x&#039;"),
    ("x > y", "x &gt; y"),
])
def test_sanitize(spark, raw, want):
    assert one(spark, lambda c: escape_html(strip_tags(c)), raw) == want


def test_fold(spark):
    assert one(spark, fold, "ÁRBOL Ñandú Pingüino") == "arbol nandu pinguino"


def test_default_period_overflows_like_calendar_arithmetic():
    assert default_period("2024-03-31 10:00:00") == ("2024-03-02", "2024-03-31")
    assert default_period("2024-01-15", "2023-12-01") == ("2023-12-01", "2024-01-15")


def test_six_months_back_clamps_to_month_end():
    assert months_before("2025-03-31 12:00:00", 6, from_midnight=True) == "2024-09-30 00:00:00"
    assert months_before("2025-03-31 12:00:00", 6, from_midnight=False) == "2024-09-30 12:00:00"


def test_rule_types(spark):
    from freightlens.operators.validation import wrong_type
    rows = [("string", "12:30:00"), ("string", "1:30:00"), ("string", "24:00:00"), ("number", "1e3"),
            ("string", "1e3"), ("string", "1.234,50"), ("string", "2024-02-29"), ("string", "2024-02-30")]
    df = spark.createDataFrame(rows, "k string, t string")
    got = df.select(wrong_type(F.col("k"), F.col("t"), "time").alias("time"),
                    wrong_type(F.col("k"), F.col("t"), "number").alias("number"),
                    wrong_type(F.col("k"), F.col("t"), "date").alias("date")).collect()
    assert [r.time for r in got][:3] == [False, True, True]
    assert [r.number for r in got][3:6] == [False, False, True]
    assert [r.date for r in got][6:] == [False, True]
    with pytest.raises(ValueError):
        wrong_type(F.col("k"), F.col("t"), "colour")


def test_search_keeps_wildcards(spark):
    from freightlens.functions.text import contains_folded
    df = spark.createDataFrame([("Andina S.A.",), ("ANDINA 100%",), ("Los Andes",), ("a\\b",)], "v string")
    hits = lambda term: sorted(r.v for r in df.where(contains_folded(F.col("v"), term)).collect())
    assert hits("andina") == ["ANDINA 100%", "Andina S.A."]
    assert hits("and_na") == ["ANDINA 100%", "Andina S.A."]
    assert hits("a%s") == ["Andina S.A.", "Los Andes"]
    assert hits("a\\b") == ["a\\b"]


def test_format_audit(spark):
    from freightlens.plans.cleansing import format_audit
    # Made-up values for the test.
    df = spark.createDataFrame([('{"a": 1}', "2024-02-29", "aGVsbG8="), ('{"a": 1', "2024-02-30", "aGVsbG8"),
                                (None, "05/01/2026", "!!")], "j string, d string, b string")
    got = {(r.column, r.check): (r.checked, r.invalid)
           for r in format_audit(df, [("j", "json"), ("d", "date"), ("b", "base64")]).collect()}
    assert got == {("j", "json"): (2, 1), ("d", "date"): (3, 2), ("b", "base64"): (3, 2)}


def test_json_bodies_are_one_value_with_white_space_around(spark):
    from freightlens.functions import jsonbody
    bodies = {'{"a":1}\n': True, ' \t{"a":{}} ': True, "[1]": True, "3": True, "null": True, '"x"': True,
              '{"a":1} {"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1}],[{"b":2}': False,
              '{"a":1},"x":{}': False, '{"a":1}},{"b":{}': False, '{"a":': False, "": False, None: False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in df.withColumn("ok", jsonbody.is_complete_json("body")).collect()}
    assert {k: bool(v) for k, v in got.items()} == bodies


def test_bounds_on_dates_and_array_sizes(spark):
    from freightlens.operators.validation import too_early, too_few, too_late, too_many
    df = spark.sql("SELECT DATE'2024-03-01' AS d, TIMESTAMP_NTZ'2024-03-01 12:00:00' AS t, array(1, 2) AS a")
    bounds = [too_early("d", "2024-03-01"), too_early("d", "2024-03-02"), too_late("d", "2024-03-01"), too_late("t", "2024-03-01"),
              too_few("a", 2), too_few("a", 3), too_many("a", 2), too_many("a", 1)]
    assert list(df.select(*[c.alias(f"c{i}") for i, c in enumerate(bounds)]).collect()[0]) == [False, True] * 4
