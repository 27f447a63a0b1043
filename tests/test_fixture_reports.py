"""Report results on a hand-sized fixture for January 2024, worked out by hand."""

from decimal import Decimal

import pytest

from freightlens.params import ReportParams
from freightlens.plans import client_report, dashboard, driver_report, invoice_report
from tests.fixture_tables import fixture_tables

JAN = ReportParams(date_from="2024-01-01", date_to="2024-01-31", as_of="2024-02-15 12:00:00")


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def test_dashboard_counts(t):
    r = dashboard.dashboard_counts(t, JAN).collect()[0]
    # Shipment 7 is one second after the bare end date's midnight: out.
    assert (r.total_shipments, r.pending_shipments, r.in_transit_shipments,
            r.delivered_shipments, r.cancelled_shipments) == (6, 1, 1, 3, 1)
    assert r.active_clients == 2
    assert r.total_revenue == Decimal("300.50")
    assert r.delivery_success_rate == Decimal("50.0")


def test_status_shares_need_not_sum_to_100(t):
    got = {r.status: r.percentage for r in dashboard.dashboard_status_share(t, JAN).collect()}
    assert got == {"entregado": Decimal("50.0"), "pendiente": Decimal("16.7"),
                   "en_transito": Decimal("16.7"), "cancelado": Decimal("16.7")}


def test_top_drivers_pool_non_drivers_with_unassigned(t):
    got = [tuple(r) for r in dashboard.dashboard_top_drivers(t, JAN).collect()]
    assert got == [(1, "Ana Ruiz", 3, Decimal("170.50")), (0, "Sin asignar", 2, Decimal("50.00")),
                   (2, "Luis Paz", 1, Decimal("80.00"))]


def test_top_clients_fall_back_to_customer_text(t):
    got = [tuple(r) for r in dashboard.dashboard_top_clients(t, JAN).collect()]
    assert got == [(1, "Acme", 3, Decimal("170.50")), (0, "Walk-in", 2, Decimal("50.00")),
                   (2, "Boreal", 1, Decimal("80.00"))]


def test_live_dashboard_arrays_in_rank_order(t):
    r = dashboard.live_dashboard(t, JAN).collect()[0]
    assert [d.driver_id for d in r.top_drivers] == [1, 0, 2]
    assert [s.status for s in r.status_share] == ["cancelado", "en_transito", "entregado", "pendiente"]


def test_most_active_clients_idle_only_without_dates(t):
    assert [(r.id, r.shipment_count) for r in client_report.client_most_active(t, JAN).collect()] == [(1, 3)]
    open_ended = JAN.but(date_from=None, date_to=None)
    got = [(r.id, r.shipment_count) for r in client_report.client_most_active(t, open_ended).collect()]
    assert got == [(1, 4), (3, 0)]


def test_payment_rate_threshold_and_two_invoices_per_shipment(t):
    got = [tuple(r) for r in client_report.client_payment_rate(t, JAN).collect()]
    assert got == [(1, "Acme", 4, 3, Decimal("75.00"), Decimal("175.50"))]


def test_pending_payments_take_latest_due_date_of_all_invoices(t):
    got = [tuple(r) for r in client_report.client_pending_payments(t, JAN).collect()]
    assert got[0][:4] == (1, "Acme", Decimal("20.00"), 1)
    assert str(got[0][4]) == "2024-02-02"


def test_payment_speed_threshold_is_inclusive(t):
    got = [tuple(r) for r in client_report.client_payment_speed(t, JAN).collect()]
    assert got == [(1, "Acme", 3, 9.0)]


def test_payment_timing_on_due_day_is_on_time(t):
    r = invoice_report.invoice_payment_timing(t, JAN).collect()[0]
    assert (r.total_paid, r.paid_on_time, r.paid_late, r.avg_days_late) == (3, 2, 1, 2.0)


def test_driver_summary_keeps_idle_drivers_out_of_means(t):
    r = driver_report.driver_summary(t, JAN).collect()[0]
    assert (r.total_active_drivers, r.avg_shipments_per_driver, r.max_shipments_by_driver) == (2, 3.0, 3)
    assert r.avg_completion_rate == pytest.approx(66.6667, abs=1e-4)


def test_driver_performance_lists_idle_active_drivers(t):
    got = [(r.id, r.shipment_count, r.total_revenue, r.completion_rate)
           for r in driver_report.driver_performance(t, JAN).collect()]
    assert got == [(1, 3, Decimal("170.50"), Decimal("66.67")), (4, 0, None, Decimal("0.00"))]


def test_driver_efficiency_counts_distinct_days(t):
    got = [tuple(r) for r in driver_report.driver_efficiency(t, JAN).collect()]
    assert got == [(1, "Ana Ruiz", 2, 3, Decimal("1.50"))]


def test_empty_period_gives_zero_count_and_null_sums(t):
    from freightlens.plans import general, shipment_report
    none = JAN.but(date_from="2030-01-01", date_to="2030-01-31")
    r = general.general_shipment_totals(t, none).collect()[0]
    assert (r.total, r.pendientes, r.entregados) == (0, None, None)
    s = shipment_report.shipment_status_summary(t, none).collect()[0]
    assert s.total == 0 and s.total_revenue is None
    c = dashboard.dashboard_counts(t, none).collect()[0]
    assert (c.total_shipments, c.total_revenue, c.delivery_success_rate) == (0, Decimal("0.00"), Decimal("0.0"))
