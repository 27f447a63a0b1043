"""Payment forecasts: closer than a plain mean, and blind to what is known only later."""

import datetime as dt

from pyspark.sql import functions as F

from freightlens.plans.payment_forecast import forecast_payments
from freightlens.params import DEFAULT_PARAMS
from tests.batches import bundle, table

CUT = DEFAULT_PARAMS.but(as_of="2025-07-01 00:00:00")


def invoice(i: int, issued: dt.date, terms: int | None, taken: int | None, **other) -> dict:
    """A made-up invoice, paid ``taken`` days after its issue."""
    created = dt.datetime.combine(issued, dt.time(9))
    return {"id": i, "issue_date": issued, "due_date": None if terms is None else issued + dt.timedelta(terms), "created_at": created,
            "status": "pendiente" if taken is None else "pagada", "updated_at": created + dt.timedelta(taken or 0), **other}


def forecast(spark, rows: list[dict]) -> dict:
    t = bundle(spark, None, invoices=table(spark, "invoices", rows))
    return {r.invoice_id: r.expected_on for r in forecast_payments(t, CUT).collect()}


def test_invoices_follow_their_terms(spark):
    past = [invoice(i, dt.date(2025, 1, 1), 30, 25 + i % 3) for i in range(30)]
    past += [invoice(100 + i, dt.date(2025, 1, 1), 60, 70) for i in range(25)]
    day = dt.date(2025, 8, 1)
    after = lambda n: day + dt.timedelta(n)
    new = [invoice(200, day, 30, None), invoice(201, day, 60, 3), invoice(202, day, 7, None), invoice(203, day, -40, None),
           invoice(204, day, None, None)]
    assert forecast(spark, past + new) == {200: after(26), 201: after(70), 202: after(7 - 3), 203: day, 204: day}
    changed = [r | {"status": "vencida", "quickbooks_id": "7", "updated_at": dt.datetime(2026, 1, 1)} for r in new]
    assert forecast(spark, past + changed) == forecast(spark, past + new)


def test_nothing_to_learn_from(spark):
    day = dt.date(2025, 8, 1)
    assert forecast(spark, [invoice(1, day, 30, 2), invoice(2, day, None, 2)]) == {1: dt.date(2025, 8, 31), 2: day}
    assert forecast(spark, []) == {}


def test_closer_than_the_mean_delay(spark, sf001):
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    paid = invoices.where("status = 'pagada'").withColumn("day", F.col("updated_at").cast("date"))
    mean = paid.where("created_at < '2025-07-01' and updated_at < '2025-07-01'").agg(F.avg(F.datediff("day", "issue_date"))).first()[0]
    got = paid.join(forecast_payments(bundle(spark, None, invoices=invoices), CUT), F.col("id") == F.col("invoice_id"))
    own, plain, n = got.agg(F.avg(F.abs(F.datediff("day", "expected_on"))), F.avg(F.abs(F.datediff("day", "issue_date") - mean)),
                            F.count("*")).first()
    assert n >= 100 and own <= 0.85 * plain
