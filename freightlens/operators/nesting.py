"""Nesting child rows under their parents as ordered arrays.

Children are first restricted to the wanted parents (a semi join on the
parent key), then collapsed to one array per parent with a single
aggregate, and only then joined to the parents.  Both steps shuffle on the
same key, so the parent join reuses that partitioning, and a parent's
children never multiply its other children (no item x document blow-up).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_children(parents: DataFrame, children: DataFrame, child_key: str, fields: Sequence[str],
                  name: str, parent_key: str = "id") -> DataFrame:
    """Add ``name``: the parent's children as ``array<struct<fields>>`` ordered by the first field.

    Parents without children get an empty array, never NULL.
    """
    wanted = parents.select(F.col(parent_key).alias(child_key))
    kept = children.join(wanted, child_key, "left_semi")
    packed = kept.groupBy(F.col(child_key).alias("_parent")).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
    joined = parents.join(packed, parents[parent_key] == packed["_parent"], "left").drop("_parent")
    empty = F.array().cast(packed.schema[name].dataType)
    return joined.withColumn(name, F.coalesce(F.col(name), empty))