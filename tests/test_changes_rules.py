"""Serial-order rules of the batch changes on small, made-up request logs."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.operators.changes import assign_dense_ids
from freightlens.plans import invoice_changes, party_changes
from freightlens.sources.tables import Tables
from tests import serial
from tests.batches import bundle, log, table

T0 = dt.datetime(2025, 1, 1)


def client(i, tax, name="Cliente Uno", status="active"):
    return {"id": i, "business_name": name, "tax_id": tax, "country": "Argentina",
            "credit_limit": Decimal("0.00"), "status": status, "created_at": T0, "updated_at": T0}


def test_dense_ids_across_buckets_match_rank(spark):
    seqs = [3, 17, 18, 40, 41, 42, 100, 7, 8]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    base = spark.createDataFrame([(1000,)], "_base long")
    got = assign_dense_ids(df, ["seq"], base, "_base", "id", bucket_width=4)
    assert sorted((r.seq, r.id) for r in got.collect()) == [(s, 1001 + i) for i, s in enumerate(sorted(seqs))]


def test_dense_ids_per_partition_continue_each_base(spark):
    df = spark.createDataFrame([(1, 2024), (2, 2025), (3, 2024), (9, 2025)], "seq long, y int")
    base = spark.createDataFrame([(2024, 9999)], "y int, b long")
    got = assign_dense_ids(df, ["seq"], base, "b", "n", partition=["y"], bucket_width=2)
    assert sorted((r.seq, r.n) for r in got.collect()) == [(1, 10000), (2, 1), (3, 10001), (9, 2)]


def test_invoice_number_pads_to_four_digits(spark):
    df = spark.createDataFrame([(2024, 10000), (2026, 13)], "y int, n long")
    got = [r.v for r in df.select(invoice_changes.invoice_number(F.col("y"), F.col("n")).alias("v")).collect()]
    assert got == ["F-2024-10000", "F-2026-0013"]


def test_client_tax_id_claims_and_lifespans(spark):
    clients = table(spark, "client_accounts", [client(1, "30000000001"), client(2, "30000000002")])
    reqs = log(spark, [
        (1, "client", "create", None, {"business_name": "Nuevo Uno", "tax_id": "30000000001"}),  # held by 1
        (2, "client", "create", None, {"business_name": "Nuevo Dos", "tax_id": "30000000009"}),  # claims 9
        (3, "client", "create", None, {"business_name": "Nuevo Tres", "tax_id": "30000000009"}),  # taken in batch
        (4, "client", "update", 1, {"business_name": "Uno Renombrado", "tax_id": "30000000001"}),  # own id exempt
        (5, "client", "delete", 2, {}),
        (6, "client", "update", 2, {"business_name": "Ya Borrado", "tax_id": "30000000002"}),  # after delete
        (7, "client", "update", 3, {"business_name": "Recién Creado", "tax_id": "30000000009",
                                    "status": "inactive"}),  # the client created at seq 2
        (8, "client", "create", None, '{"business_name": "Roto"'),
    ])
    out = {r.id: r for r in party_changes.apply_client_changes(bundle(spark, reqs, client_accounts=clients)).collect()}
    assert sorted(out) == [1, 3]
    assert out[1].business_name == "Uno Renombrado" and out[1].created_at == T0
    assert out[3].business_name == "Recién Creado" and out[3].status == "inactive"
    assert out[3].country == "Argentina" and out[3].credit_limit == Decimal("0.00")


def test_user_patches_merge_field_by_field(spark):
    # Users, emails and passwords below are made up for the test.
    users = table(spark, "app_users", [
        {"id": 1, "email": "ana@x.test", "firstname": "Ana", "lastname": "Ruiz", "role": "transportista",
         "active": True, "created_at": T0}])
    reqs = log(spark, [
        (1, "user", "patch", 1, {"firstname": "ANA MARÍA, SOL"}),
        (2, "user", "deactivate", 1, {}),
        (3, "user", "patch", 1, {"role": "admin"}),
        (4, "user", "patch", 1, {}),  # no field: rejected
        (5, "user", "create", None, {"email": "ANA@x.test", "firstname": "Otra", "lastname": "Ana",
                                     "password": "secreto1"}),  # email taken, ignoring case
        (6, "user", "create", None, {"email": "luis@x.test", "firstname": "luis", "lastname": "o'brien",
                                     "password": "secreto1", "role": "transportista"}),
        (7, "user", "patch", 2, {"active": False}),  # the user created at seq 6
        (8, "user", "patch", 1, {"active": True}),
        (9, "user", "create", None, {"email": "sin@rol.test", "firstname": "Sin", "lastname": "Rol",
                                     "password": "secreto1"}),  # role is required
    ])
    out = {r.id: r for r in party_changes.apply_user_changes(bundle(spark, reqs, app_users=users)).collect()}
    assert sorted(out) == [1, 2]
    assert (out[1].firstname, out[1].role, out[1].active) == ("Ana María Sol", "admin", True)
    assert (out[2].firstname, out[2].lastname, out[2].role, out[2].active) == ("Luis", "O'brien", "transportista", False)


def test_item_descriptions_get_or_create_is_idempotent(spark):
    vocab = table(spark, "item_descriptions", [
        {"id": 1, "description": "Pallet", "is_default": True},
        {"id": 2, "description": "Caja", "is_default": False}])
    reqs = log(spark, [
        (1, "item_description", "create", None, {"description": "PALLET"}),
        (2, "item_description", "create", None, {"description": "Neumático"}),
        (3, "item_description", "create", None, {"description": "neumatico"}),
        (4, "item_description", "delete", 1, {}),  # default: refused
        (5, "item_description", "delete", 2, {}),
        (6, "item_description", "create", None, {"description": "caja"}),  # deleted before: new entry
        (7, "item_description", "create", None, {"description": "x"}),  # too short
    ])
    res = party_changes.item_description_changes(bundle(spark, reqs, item_descriptions=vocab))
    got = sorted(tuple(r) for r in res.output.collect())
    assert got == [(1, "create", True, 1, False), (2, "create", True, 3, True), (3, "create", True, 3, False),
                   (4, "delete", False, None, False), (5, "delete", True, 2, False),
                   (6, "create", True, 4, True), (7, "create", False, None, False)]
    again = party_changes.item_description_changes(
        bundle(spark, reqs, item_descriptions=res.tables["item_descriptions"]))
    assert again.output.where("created").count() == 0
    assert again.tables["item_descriptions"].count() == res.tables["item_descriptions"].count()


def test_only_requests_that_can_pass_claim_a_unique_value(spark):
    good = {"firstname": "Ana", "lastname": "Paz", "role": "contable", "email": "ana@example.com", "password": "secreto"}
    requests = log(spark, [
        (1, "client", "create", None, {"business_name": "x", "tax_id": "30000000011"}),  # name too short
        (2, "client", "create", None, {"business_name": "Primero", "tax_id": "30000000011"}),
        (3, "client", "update", 900, {"business_name": "Nadie", "tax_id": "30000000012"}),  # unknown client
        (4, "client", "create", None, {"business_name": "Segundo", "tax_id": "30000000012"}),
        (5, "client", "create", None, {"business_name": "Tercero", "tax_id": "30000000012"}),  # taken by 4
        (6, "user", "create", None, good | {"password": "no"}),
        (7, "user", "create", None, good),
    ])
    t = bundle(spark, requests)
    assert sorted(r.business_name for r in party_changes.client_changes(t).output.collect()) == ["Primero", "Segundo"]
    assert [r.email for r in party_changes.user_changes(t).output.collect()] == ["ana@example.com"]


def random_requests(rng, n):
    """Made-up requests over a few clients, users, texts and unique values, so that they often meet."""
    good = {"firstname": "Ana", "lastname": "Paz", "role": "contable", "password": "secreto"}
    out = []
    for seq in range(1, n + 1):
        target, value = rng.randrange(1, 9), rng.randrange(4)
        client = {"business_name": rng.choice(["Uno", "Dos", "x"]), "tax_id": f"3000000001{value}"}
        user = {"email": f"u{value}@example.com"}
        out.append((seq, *rng.choice([
            ("client", "create", None, client), ("client", "update", target, client), ("client", "delete", target, {}),
            ("user", "create", None, good | user), ("user", "patch", target, user),
            ("user", "patch", target, user | {"role": "nobody"}),
            ("item_description", "create", None, {"description": f"texto {value}"}),
            ("item_description", "delete", target, {})])))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_random_requests_equal_serial_application(spark, tmp_path, seed):
    requests = log(spark, random_requests(random.Random(seed), 120))
    tables = {
        "change_requests": requests,
        "client_accounts": table(spark, "client_accounts", [
            {"id": i, "business_name": "Cliente", "tax_id": f"3000000001{i}", "created_at": T0, "updated_at": T0} for i in (1, 2)]),
        "app_users": table(spark, "app_users", [
            {"id": i, "email": f"U{i}@example.com", "firstname": "Eva", "lastname": "Sol", "role": "admin", "active": True,
             "created_at": T0} for i in (1, 2)]),
        "item_descriptions": table(spark, "item_descriptions", [
            {"id": 1, "description": "Texto 1", "is_default": True}, {"id": 2, "description": "texto 2", "is_default": False}]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    t, root = Tables(spark, str(tmp_path)), str(tmp_path)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    cols = ("id", "business_name", "tax_id", "country", "credit_limit", "status", "created_at", "updated_at")
    assert rows(party_changes.apply_client_changes(t).select(*cols)) == serial.client_changes(root)
    assert rows(party_changes.apply_user_changes(t)) == serial.user_changes(root)
    assert rows(party_changes.apply_item_description_changes(t)) == sorted(serial.item_descriptions(root))
