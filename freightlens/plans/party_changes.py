"""Batch changes to clients, subclients, staff users and the item vocabulary.

Serial semantics, computed with joins and aggregates:

* a unique value (client tax id, user email) belongs to its holder until an
  applied update or delete frees it, and then to the first passing request;
* new rows are numbered ``max(id) + 1, ...`` in ``seq`` order;
* a row exists from its creation (or from the start, for stored rows) until
  its first delete, and an update or patch applies only inside that span;
* the last applied full update wins; patches merge field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions import jsonbody as jb
from freightlens.functions.text import fold, normalize_name
from freightlens.operators.changes import (ChangeResult, assign_dense_ids, latest_by_seq, materialize,
                                           one_value, quarantine, request_batch, with_errors)
from freightlens.operators.claims import BEFORE_ALL, before_each, settle_claims
from freightlens.operators.rollups import USER_ROLES
from freightlens.operators.validation import (FieldRules, bad_email, compile_rules, flag_exists, not_in,
                                              too_long, too_short)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_change_job
from freightlens.sources.schemas import MONEY, columns
from freightlens.sources.tables import Tables


def _k(n: str) -> Column:
    return F.col(f"k_{n}")


def _t(n: str) -> Column:
    return F.col(f"t_{n}")


def _present(n: str) -> Column:
    return jb.present_kind(_k(n))


def _text_rules(name: str, lo: int, hi: int, required: bool = True) -> FieldRules:
    return (FieldRules(name, required, present=_present(name))
            .add("type", _k(name) != "string")
            .add("min", too_short(jb.string_from(_k(name), _t(name)), lo))
            .add("max", too_long(jb.string_from(_k(name), _t(name)), hi)))


def flag_taken(requests: DataFrame, kind: Column, value: Column, passes: Column, holders: DataFrame,
               flag: str) -> DataFrame:
    """``requests`` with ``flag``: another row holds the unique value when the request's turn comes."""
    asked = requests.select("seq", kind.alias("kind"), "target_id", value.alias("value"), passes.alias("passes"))
    settled = settle_claims(asked, holders).select("seq", F.col("taken").alias(flag))
    return materialize(requests.join(settled, "seq"))


def lifespans(stored: DataFrame, created: DataFrame, deletes: DataFrame | None) -> DataFrame:
    """``id``, ``start`` (creation seq, or before all) and ``end`` (first later delete seq, or NULL)."""
    spans = stored.select("id", F.lit(BEFORE_ALL).cast("long").alias("start")).unionByName(
        created.select("id", F.col("seq").alias("start")))
    if deletes is None:
        return spans.withColumn("end", F.lit(None).cast("long"))
    d = deletes.select(F.col("target_id").alias("id"), F.col("seq").alias("_dseq"))
    ends = (spans.join(d, "id").where(F.col("_dseq") > F.col("start"))
            .groupBy("id", "start").agg(F.min("_dseq").alias("end")))
    return spans.join(ends, ["id", "start"], "left")


def alive_at(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Events whose ``target_id`` exists at the event's ``seq``."""
    s = spans.select(F.col("id").alias("target_id"), "start", "end")
    return (events.join(s, "target_id")
            .where((F.col("seq") > F.col("start")) & (F.col("end").isNull() | (F.col("seq") < F.col("end"))))
            .drop("start", "end"))


# ---------------------------------------------------------------- clients

CLIENT_FIELDS = [c for c in columns("client_accounts") if c not in ("id", "created_at", "updated_at")]


def client_values() -> dict[str, Column]:
    """Client columns from a request body, with the create/update defaults."""
    out = {}
    for c in CLIENT_FIELDS:
        if c == "credit_limit":
            out[c] = F.coalesce(jb.number_from(_k(c), _t(c), MONEY), F.lit(0).cast(MONEY))
        elif c == "country":
            out[c] = F.coalesce(_t(c), F.lit("Argentina"))
        elif c == "status":
            out[c] = F.coalesce(_t(c), F.lit("active"))
        else:
            out[c] = F.when(_present(c), _t(c))
    return out


def client_changes(t: Tables) -> ChangeResult:
    """Client creates, full updates and hard deletes; returns the new client table."""
    r = request_batch(t.change_requests, "client", ["create", "update", "delete"])
    r = jb.with_members(r, "v", CLIENT_FIELDS).drop(*[f"m_{c}" for c in CLIENT_FIELDS])
    writes = F.col("action").isin("create", "update")

    def rules(taken: Column = F.col("_tax_taken")):
        return compile_rules([_text_rules("business_name", 3, 100),
                              _text_rules("tax_id", 8, 20).add("unique", taken)])

    passes = F.col("body_ok") & (~writes | (F.size(rules(F.lit(False))) == 0))
    r = flag_taken(materialize(r), F.col("action"), F.when(writes, jb.string_from(_k("tax_id"), _t("tax_id"))), passes,
                   t.clients.select("id", F.col("tax_id").alias("value")), "_tax_taken")
    r = materialize(with_errors(r, F.when(writes, rules()).otherwise(F.array())))
    base = one_value(t.clients, F.max("id"), "_base")
    created = materialize(assign_dense_ids(r.where(F.col("accepted") & (F.col("action") == "create")), ["seq"],
                                           base, "_base", "id"))
    ok = r.where("accepted")
    spans = lifespans(t.clients, created, ok.where(F.col("action") == "delete"))
    updates = alive_at(ok.where(F.col("action") == "update"), spans)
    vals = client_values()
    shaped_updates = updates.select(F.col("target_id").alias("id"), "seq", "received_at",
                                    *[e.alias(c) for c, e in vals.items()])
    last = latest_by_seq(shaped_updates, "id", [*CLIENT_FIELDS, "received_at"])
    new_rows = created.select("id", *[e.alias(c) for c, e in vals.items()],
                              F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    current = t.clients.select(*columns("client_accounts")).unionByName(new_rows)
    alive = spans.where(F.col("end").isNull()).select("id")
    current = current.join(alive, "id", "left_semi")
    upd = last.select("id", *[F.col(c).alias(f"_u_{c}") for c in CLIENT_FIELDS],
                      F.col("received_at").alias("_u_at"), F.lit(True).alias("_hit"))
    j = current.join(upd, "id", "left")
    out = j.select(*[F.when(F.col("_hit").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
                     if c in CLIENT_FIELDS else
                     (F.when(F.col("_hit").isNotNull(), F.col("_u_at")).otherwise(F.col(c)).alias(c)
                      if c == "updated_at" else F.col(c))
                     for c in columns("client_accounts")])
    result = ChangeResult(out, {"client_accounts": out}, quarantine(r), extra={"lifespans": spans})
    return result.touching("client_accounts", last.select("id"), created.select("id"), spans.where("end IS NOT NULL").select("id"))


# ------------------------------------------------------------- subclients

SUBCLIENT_FIELDS = ("client_id", "name", "business_name", "tax_id")


def subclient_changes(t: Tables, client_lifespans: DataFrame | None = None) -> ChangeResult:
    """Append subclients whose parent client exists; ``name`` defaults to the business name.

    ``client_lifespans`` (from :func:`client_changes` over the same log)
    makes "exists" mean "exists at the request's ``seq``".
    """
    r = request_batch(t.change_requests, "subclient", ["create"])
    r = jb.with_members(r, "v", SUBCLIENT_FIELDS).drop(*[f"m_{c}" for c in SUBCLIENT_FIELDS])
    num = jb.number_from(_k("client_id"), _t("client_id"), "decimal(38,6)")
    r = r.withColumn("b_client_id", F.when(num == F.floor(num), num.cast("long")))
    if client_lifespans is None:
        r = flag_exists(r, "b_client_id", t.clients, "_parent_known")
    else:
        spans = client_lifespans.select(F.col("id").alias("_pid"), "start", "end")
        alive = (r.select("seq", "b_client_id").join(spans, F.col("b_client_id") == F.col("_pid"))
                 .where((F.col("seq") > F.col("start")) & (F.col("end").isNull() | (F.col("seq") < F.col("end"))))
                 .select("seq").distinct().withColumn("_parent_known", F.lit(True)))
        r = r.join(alive, "seq", "left").withColumn("_parent_known", F.coalesce("_parent_known", F.lit(False)))
    rules = [FieldRules("client_id", True, present=_present("client_id"))
             .add("exists", ~F.coalesce(F.col("_parent_known"), F.lit(False))),
             _text_rules("business_name", 3, 100)]
    r = materialize(with_errors(r, compile_rules(rules)))
    base = one_value(t.subclients, F.max("id"), "_base")
    added = assign_dense_ids(r.where("accepted"), ["seq"], base, "_base", "id")
    business = jb.string_from(_k("business_name"), _t("business_name"))
    out = added.select("id", F.col("b_client_id").alias("client_id"),
                       F.coalesce(F.when(_present("name"), _t("name")), business).alias("name"),
                       business.alias("business_name"), F.when(_present("tax_id"), _t("tax_id")).alias("tax_id"),
                       F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return ChangeResult(out, {"subclients": t.base("subclients").unionByName(out)}, quarantine(r),
                        {"subclients": out})


# ------------------------------------------------------------------ users

USER_FIELDS = ("email", "firstname", "lastname", "password", "role", "active")
PATCHABLE = ("email", "firstname", "lastname", "role", "active")


def user_changes(t: Tables) -> ChangeResult:
    """User creates, field-by-field patches and deactivations; returns the new user table."""
    r = request_batch(t.change_requests, "user", ["create", "patch", "deactivate"])
    r = jb.with_members(r, "v", USER_FIELDS).drop(*[f"m_{c}" for c in USER_FIELDS])
    act = F.col("action")
    email = jb.string_from(_k("email"), _t("email"))
    claims = (act == "create") | ((act == "patch") & _present("email"))
    taken = F.col("_email_taken")
    create_rules = lambda taken: [
        FieldRules("email", True, present=_present("email")).add("type", _k("email") != "string")
        .add("email", bad_email(email)).add("unique", taken),
        _text_rules("firstname", 3, 50), _text_rules("lastname", 3, 50), _text_rules("password", 6, 20),
        FieldRules("role", True, present=_present("role")).add("type", _k("role") != "string")
        .add("allowed", not_in(_t("role"), USER_ROLES)),
    ]
    patch_rules = lambda taken: [
        FieldRules("fields", True, present=F.lit(True)).add(
            "min", ~(_present("email") | _present("firstname") | _present("lastname")
                     | _present("role") | _present("active"))),
        FieldRules("email", False, present=_present("email")).add("type", _k("email") != "string")
        .add("email", bad_email(email)).add("unique", taken),
        _text_rules("firstname", 3, 50, required=False), _text_rules("lastname", 3, 50, required=False),
        FieldRules("role", False, present=_present("role")).add("allowed", not_in(_t("role"), USER_ROLES)),
        FieldRules("active", False, present=_present("active")).add("type", _k("active") != "boolean"),
    ]
    errors = lambda taken: (F.when(act == "create", compile_rules(create_rules(taken)))
                            .when(act == "patch", compile_rules(patch_rules(taken))).otherwise(F.array()))
    kind = F.when(act == "create", "create").otherwise("update")
    r = flag_taken(materialize(r), kind, F.when(claims, F.lower(email)),
                   F.col("body_ok") & (F.size(errors(F.lit(False))) == 0),
                   t.users.select("id", F.lower("email").alias("value")), "_email_taken")
    r = materialize(with_errors(r, errors(taken)))
    base = one_value(t.users, F.max("id"), "_base")
    created = materialize(assign_dense_ids(r.where(F.col("accepted") & (act == "create")), ["seq"], base, "_base", "id"))
    spans = lifespans(t.users, created, None)
    edits = r.where(F.col("accepted") & act.isin("patch", "deactivate"))
    applied = materialize(alive_at(edits, spans))
    unknown = edits.join(applied.select("seq"), "seq", "left_anti")
    values = {
        "email": F.when(_present("email"), email),
        "firstname": F.when(_present("firstname"), normalize_name(_t("firstname"))),
        "lastname": F.when(_present("lastname"), normalize_name(_t("lastname"))),
        "role": F.when(_present("role"), _t("role")),
        "active": F.when(act == "deactivate", F.lit(False))
        .when(_present("active"), _t("active").try_cast("boolean")),
    }
    shaped = applied.select(F.col("target_id").alias("id"), "seq", *[e.alias(f) for f, e in values.items()])
    merged = None
    for f in PATCHABLE:
        one = latest_by_seq(shaped.where(F.col(f).isNotNull()), "id", [f])
        merged = one if merged is None else merged.join(one, "id", "full")
    new_rows = created.select(
        "id", email.alias("email"), normalize_name(_t("firstname")).alias("firstname"),
        normalize_name(_t("lastname")).alias("lastname"),
        _t("role").alias("role"),
        F.lit(True).alias("active"), F.col("received_at").alias("created_at"))
    current = t.users.select(*columns("app_users")).unionByName(new_rows)
    m = merged.select("id", *[F.col(f).alias(f"_p_{f}") for f in PATCHABLE])
    j = current.join(m, "id", "left")
    out = j.select(*[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in PATCHABLE else F.col(c)
                     for c in columns("app_users")])
    rejected = quarantine(r).unionByName(
        unknown.select(*quarantine(r).columns[:-1]).withColumn(
            "errors", F.array(F.struct(F.lit("target_id").alias("field"), F.lit("exists").alias("rule")))))
    return (ChangeResult(out, {"app_users": out}, rejected, extra={"lifespans": spans})
            .touching("app_users", merged.select("id"), created.select("id")))


# ------------------------------------------------------- item vocabulary

def item_description_changes(t: Tables) -> ChangeResult:
    """Get-or-create vocabulary entries and delete non-default ones.

    Texts match after folding.  A create returns the id of a live matching
    entry (the lowest stored id, or the entry an earlier create added);
    otherwise the first such create adds the entry (non-default, its own
    spelling), numbered after the current maximum in ``seq`` order.  A
    delete removes a non-default entry, also one that the batch added; default
    entries, unknown ids and repeated deletes are refused.  Running a batch twice adds
    nothing the second time.
    """
    r = request_batch(t.change_requests, "item_description", ["create", "delete"])
    r = jb.with_members(r, "v", ("description",)).drop("m_description")
    act = F.col("action")
    r = materialize(with_errors(r, F.when(act == "create", compile_rules([_text_rules("description", 2, 100)]))
                                .otherwise(F.array())))
    stored = t.item_descriptions.select("id", "description", "is_default", fold("description").alias("_key"))
    defaults = stored.where("is_default").select(F.col("id").alias("target_id"), F.lit(True).alias("_default"))
    text = F.when(act == "create", _t("description"))
    asked = r.join(defaults, "target_id", "left").select(
        "seq", act.alias("kind"), "target_id", fold(text).alias("value"), text.alias("description"),
        (F.col("accepted") & ((act == "create") | F.col("_default").isNull())).alias("passes"))
    asked = materialize(asked)
    done = materialize(asked.join(settle_claims(asked, stored.select("id", F.col("_key").alias("value"))), "seq"))
    is_create = F.col("kind") == "create"
    added = done.where(is_create & F.col("passes") & ~F.col("taken"))
    removed = done.where(~is_create & F.col("passes") & F.col("alive")).groupBy("id").agg(F.min("seq").alias("_del_seq"))
    # A text already present is the lowest stored entry still there, or else the latest one added.
    matched = (done.where(is_create & F.col("passes") & F.col("taken")).select("seq", "value")
               .join(stored.join(removed, "id", "left").select(F.col("id").alias("_sid"), F.col("_key").alias("value"),
                                                               "_del_seq"), "value")
               .where(F.col("_del_seq").isNull() | (F.col("seq") < F.col("_del_seq")))
               .groupBy("seq").agg(F.min("_sid").alias("_stored_id")))
    new_id = F.when(F.col("passes") & ~F.col("taken"), F.col("id"))
    creates = (before_each(done.where(is_create & F.col("passes")).withColumn("new_id", new_id), "value", lasts=("new_id",))
               .join(matched, "seq", "left")
               .select("seq", F.lit("create").alias("action"), F.lit(True).alias("accepted"),
                       F.coalesce("new_id", "_stored_id", "before_new_id").alias("description_id"),
                       F.col("new_id").isNotNull().alias("created")))
    ok = ~is_create & F.col("passes") & F.col("alive")
    others = done.where(~is_create | ~F.col("passes")).select(
        "seq", F.col("kind").alias("action"), ok.alias("accepted"), F.when(ok, F.col("id")).alias("description_id"),
        F.lit(False).alias("created"))
    report = creates.unionByName(others)
    table = (t.base("item_descriptions")
             .unionByName(added.select("id", "description", F.lit(False).alias("is_default")))
             .join(removed, "id", "left_anti"))
    return ChangeResult(report, {"item_descriptions": table}, quarantine(r))


def apply_client_changes(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The client table after the passing creates, updates and deletes."""
    return client_changes(t).output


def insert_subclients(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The subclients appended from create requests."""
    return subclient_changes(t).output


def apply_user_changes(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The user table after creates, patches and deactivations."""
    return user_changes(t).output


def apply_item_description_changes(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per vocabulary request: accepted, the id returned/created/deleted, whether it was created."""
    return item_description_changes(t).output


apply_client_changes_job = as_change_job(client_changes, "apply_client_changes")
insert_subclients_job = as_change_job(subclient_changes, "insert_subclients")
apply_user_changes_job = as_change_job(user_changes, "apply_user_changes")
apply_item_description_changes_job = as_change_job(item_description_changes,
                                                   "apply_item_description_changes")
