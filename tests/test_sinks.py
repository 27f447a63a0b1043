"""Written files read back as they were meant: CSV extracts, JSON listings, snapshots."""

import csv
import json
import os

from freightlens.params import ReportParams
from freightlens.plans import exports, listings
from freightlens.sources.sinks import to_json_column, write_json
from freightlens.sources.tables import Tables


def test_export_csv_round_trip(spark, sf001, scratch_dir):
    df = exports.export_shipments_job(spark, sf001)
    path = exports.write_export(df, "shipments", scratch_dir, "2025-03-31 12:00:00")
    assert os.path.basename(path) == "estadisticas_envios_2025-03-31.csv"
    with open(path, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["Código de Referencia", "Cliente", "Fecha", "Origen", "Destino", "Costo", "Estado"]
    want = df.collect()
    assert len(rows) - 1 == len(want)
    for line, r in zip(rows[1:], want):
        assert line[0] == r.ref_code and line[1] == r.customer
        assert line[2] == r.day.isoformat()
        assert line[5] == f"{r.shipping_cost:.2f}"


def test_empty_export_is_header_only(spark, sf001, scratch_dir):
    p = ReportParams(date_from="1990-01-01", date_to="1990-01-31")
    df = exports.export_clients(Tables(spark, sf001), p)
    path = exports.write_export(df, "clients", scratch_dir, "2025-03-31")
    with open(path, encoding="utf-8") as fh:
        assert fh.read().strip() == "Cliente,Total Envíos,Ingresos Total,Último Envío"


def test_listing_json_keeps_null_fields(spark, sf001, scratch_dir):
    df = listings.list_shipments_job(spark, sf001)
    folder = write_json(df, scratch_dir, "shipments")
    lines = [json.loads(line) for f in sorted(os.listdir(folder)) if f.endswith(".json")
             for line in open(os.path.join(folder, f), encoding="utf-8")]
    assert len(lines) == df.count()
    assert all("subclient" in x and "items" in x and "documents" in x for x in lines)
    text = to_json_column(df).first().json
    assert '"comments":' in text


def test_upload_folder_listing_matches_document_paths(spark, scratch_dir):
    from freightlens.plans.documents import list_upload_folder, pdf_inventory
    # Made-up files: PDFs in any letter case, other extensions and an empty file.
    uploads = os.path.join(scratch_dir, "uploads")
    os.makedirs(uploads)
    for name, body in (("a.pdf", b"%PDF-1"), ("b.PDF", b"%PDF-2"), ("c.pdf.tmp", b"x"), ("d.jpg", b"y"),
                       ("e.pdf", b"")):
        with open(os.path.join(uploads, name), "wb") as fh:
            fh.write(body)
    listing = list_upload_folder(spark, scratch_dir)
    got = sorted((r.path, r.name, r.size) for r in pdf_inventory(listing).collect())
    # Spark's file sources skip zero-length files, so the empty e.pdf is not listed.
    assert got == [("uploads/a.pdf", "a.pdf", 6), ("uploads/b.PDF", "b.PDF", 6)]


def test_write_table_round_trip(spark, sf001, scratch_dir):
    from freightlens.sources.sinks import write_table
    from freightlens.sources.tables import read_table
    src = Tables(spark, sf001).clients
    loc = write_table(src, os.path.join(scratch_dir, "client_accounts"))
    back = read_table(spark, "client_accounts", loc)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_split_valid_accounts_for_every_row(spark, sf001):
    from freightlens.operators.validation import FieldRules, compile_rules, split_valid, too_short
    users = Tables(spark, sf001).users
    ok, bad = split_valid(users, compile_rules([FieldRules("lastname", True).add("min", too_short("lastname", 5))]))
    assert ok.count() + bad.count() == users.count()
    assert bad.where("size(errors) = 0").count() == 0


def test_jobs_write_their_files(spark, sf001, scratch_dir):
    rows = exports.export_drivers_job(spark, sf001, scratch_dir).collect()
    name, = [f for f in os.listdir(scratch_dir) if f.endswith(".csv")]
    with open(os.path.join(scratch_dir, name), newline="", encoding="utf-8") as fh:
        assert len(list(csv.reader(fh))) == len(rows) + 1
    invoices = listings.list_invoices_job(spark, sf001, scratch_dir)
    assert spark.read.json(os.path.join(scratch_dir, "invoices")).count() == invoices.count()
