"""Unique values claimed and released by a batch of requests.

Whether a request may take a value depends on what earlier requests did, and
the ids of new rows on how many of those succeeded.  The outcome is found in
rounds: each computes every request's outcome from the outcomes of the round
before, until none changes.  A request is right as soon as all those that it
depends on are, so the result is that of applying the requests one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.changes import SEQ_BUCKET, assign_dense_ids, materialize, one_value

BEFORE_ALL = -1  # "seq" of stored rows: they come before every request


def before_each(df: DataFrame, key: str, sums: tuple[str, ...] = (), lasts: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with, for each column, ``before_<column>`` over the key's rows of lower ``seq``.

    Gives the sum of ``sums`` and the last value other than NULL of ``lasts``.
    Ranges of ``seq`` are worked out apart and joined by their totals, so a key
    with very many rows is shared by several tasks.
    """
    names = [*sums, *lasts]
    df = df.withColumn("_bucket", F.floor(F.col("seq") / SEQ_BUCKET))
    totals = df.groupBy(key, "_bucket").agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in lasts])
    inside = Window.partitionBy(key, "_bucket").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    fold = lambda c: F.sum(c) if c in sums else F.last(c, ignorenulls=True)
    carried = totals.select(key, "_bucket", *[fold(c).over(across).alias(f"_carried_{c}") for c in names])
    out = df.select("*", *[fold(c).over(inside).alias(f"_inside_{c}") for c in names]).join(carried, [key, "_bucket"])
    zero = F.lit(0)
    for c in names:
        near, far = F.col(f"_inside_{c}"), F.col(f"_carried_{c}")
        out = out.withColumn(f"before_{c}", F.coalesce(near, zero) + F.coalesce(far, zero) if c in sums
                             else F.coalesce(near, far))
    return out.drop("_bucket", *[f"{p}_{c}" for c in names for p in ("_inside", "_carried")])


def settle_claims(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """``seq``, ``id``, ``alive`` and ``taken`` for every request, as applying them one by one gives.

    ``requests`` has ``seq``, ``kind`` (create, update or delete),
    ``target_id``, ``value`` (the unique value asked for, or NULL) and
    ``passes`` (no other rule is broken); ``holders`` has the stored ``id`` and
    ``value``.  ``taken``: another row holds the value at that time.  ``id`` is
    the row created or addressed, and ``alive`` whether it exists by then.
    """
    create, delete = F.col("kind") == "create", F.col("kind") == "delete"
    claimed = requests.select("value").where("value IS NOT NULL").distinct()
    addressed = requests.where(~create).select(F.col("target_id").alias("id")).distinct()
    stored = materialize(holders.where("value IS NOT NULL").join(claimed, "value", "left_semi").select("id", "value")
                         .union(holders.join(addressed, "id", "left_semi").select("id", "value")).distinct())
    old = stored.select("id", F.lit(BEFORE_ALL).cast("long").alias("seq"), F.lit("create").alias("kind"), "value",
                        F.lit(True).alias("ok"), F.lit(True).alias("stored"))
    base = materialize(one_value(holders, F.max("id"), "_base"))
    known = materialize(requests.select("seq", "kind", "target_id", "value", "passes", F.lit(False).alias("taken")))
    while True:
        known = known.withColumn("ok", F.col("passes") & ~F.col("taken"))
        new = assign_dense_ids(known.where(create & F.col("ok")).select("seq"), ["seq"], base, "_base", "new_id")
        # A refused create has no row; its negative seq stands for one.
        row = F.when(create, F.coalesce("new_id", -F.col("seq") - 1)).otherwise(F.coalesce("target_id", -F.col("seq") - 1))
        events = (known.join(new, "seq", "left")
                  .select(row.alias("id"), "seq", "kind", "value", "ok", F.lit(False).alias("stored")).unionByName(old)
                  .withColumn("exists", F.when(F.col("ok") & create, True).when(F.col("ok") & delete, False))
                  .withColumn("held", F.when(F.col("ok"), F.col("value"))))
        events = materialize(before_each(events, "id", lasts=("exists", "held"))
                             .withColumn("alive", F.when(create, F.col("ok")).otherwise(F.coalesce("before_exists", F.lit(False))))
                             .withColumn("own", F.when(~create & F.col("alive"), F.col("before_held"))))
        moves = (delete | F.col("value").isNotNull()) & F.col("ok") & F.col("alive")
        step = lambda value, n, asks: F.struct(value.alias("value"), n.alias("holders"), asks.alias("asks"))
        steps = events.select("seq", "own", "stored", F.explode(F.array(
            step(F.col("value"), F.when(moves & ~delete, 1).otherwise(0), ~F.col("stored")),
            step(F.col("own"), F.when(moves, -1).otherwise(0), F.lit(False)))).alias("_s")).select("seq", "own", "_s.*")
        counted = before_each(steps.where("value IS NOT NULL"), "value", sums=("holders",)).where("asks")
        others = F.col("before_holders") - F.when(F.col("own") == F.col("value"), 1).otherwise(0)
        found = counted.select("seq", (others > 0).alias("now_taken"))
        after = materialize(known.join(found, "seq", "left").withColumn("now_taken", F.coalesce("now_taken", F.lit(False))))
        if after.where("taken <> now_taken").isEmpty():
            return events.where(~F.col("stored")).select("seq", "id", "alive").join(after.select("seq", "taken"), "seq")
        known = after.drop("taken", "ok").withColumnRenamed("now_taken", "taken")
