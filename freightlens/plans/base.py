"""Turning a plan over a table bundle into a job over a folder of tables."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.sources.tables import Tables


def as_job(plan: Callable[[Tables, ReportParams], DataFrame], **overrides) -> Callable[..., DataFrame]:
    """Wrap ``plan(t, p)`` as ``job(spark, root, params=None)``.

    ``overrides`` adjust the standard parameters for this job (a driver id,
    a search term).  Explicit ``params`` win over both.
    """

    @functools.wraps(plan)
    def job(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
        p = params if params is not None else DEFAULT_PARAMS.but(**overrides)
        return plan(Tables(spark, root), p)

    job.__name__ = plan.__name__ + "_job"
    job.__qualname__ = job.__name__
    return job


def as_json_job(plan: Callable[..., DataFrame], name: str, **overrides) -> Callable[..., DataFrame]:
    """Wrap a plan as ``job(spark, root, out_dir=None)`` that writes its rows as JSON and returns them.

    NULL fields are kept.  The folder ``name`` goes to ``out_dir``, by
    default a fresh folder under the session's checkpoint root.
    """

    def job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
        from freightlens.session import new_run_dir
        from freightlens.sources.sinks import write_json
        rows = plan(Tables(spark, root), DEFAULT_PARAMS.but(**overrides))
        write_json(rows, out_dir or new_run_dir(spark, "listings"), name)
        return rows

    job.__doc__ = plan.__doc__
    return job


def as_change_job(change: Callable[[Tables], "ChangeResult"], label: str) -> Callable[..., DataFrame]:
    """Wrap a batch change as ``job(spark, root, warehouse=None)`` that publishes its result.

    The new tables, the quarantined requests and the report are written to
    ``warehouse`` (default: a fresh folder under the session's checkpoint
    root) followed by a manifest; the job returns the report read back from
    the published files.
    """

    def job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
        from freightlens.session import new_run_dir
        from freightlens.sources.snapshots import run_change
        wh = warehouse or new_run_dir(spark, "warehouse")
        manifest = run_change(spark, root, change, wh, label)
        return spark.read.parquet(manifest["report"])

    job.__name__ = f"{label}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = (change.__doc__ or "").strip() + "\n\nPublishes the change and returns its report."
    return job
