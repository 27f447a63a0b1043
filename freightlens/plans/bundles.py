"""Whole reports: every result set of a report, as one frame or as files.

A report run yields several small result sets.  :func:`report_rows` puts
them into one frame of ``(result_set, row)`` with each row as a JSON object
(NULL fields kept), which is how the report is returned and archived;
:func:`write_report_sets` writes each set to its own JSON folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans import (client_report, driver_report, general, invoice_report, overview,
                               shipment_report, top_performers)
from freightlens.sources.sinks import write_report
from freightlens.sources.tables import Tables

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def report_rows(results: dict[str, DataFrame]) -> DataFrame:
    """All result sets as ``result_set`` and ``row`` (one JSON object per result row)."""
    frames = []
    for name, df in results.items():
        rows = df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("row"))
        frames.append(rows.select(F.lit(name).alias("result_set"), "row"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_report_sets(results: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each result set as JSON lines (NULL fields kept) under ``out_dir/<set>``."""
    return write_report(results, out_dir)


def _bundle_job(builder: Callable[[Tables, ReportParams], dict[str, DataFrame]], **overrides):
    def job(spark: SparkSession, root: str, params: ReportParams | None = None,
            out_dir: str | None = None) -> DataFrame:
        from freightlens.session import new_run_dir
        p = params if params is not None else DEFAULT_PARAMS.but(**overrides)
        results = builder(Tables(spark, root), p)
        target = out_dir or new_run_dir(spark, f"reports/{builder.__name__}")
        paths = write_report_sets(results, target)
        frames = [spark.read.text(path).select(F.lit(name).alias("result_set"), F.col("value").alias("row"))
                  for name, path in paths.items()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
    job.__name__ = builder.__name__ + "_job"
    job.__doc__ = ((builder.__doc__ or "") + "\n\nWrites every result set as JSON lines under ``out_dir`` "
                   "(default: a fresh folder under the checkpoint root) and returns the written rows.")
    return job


general_report_job = _bundle_job(general.general_report)
shipment_report_job = _bundle_job(shipment_report.shipment_report)
invoice_report_job = _bundle_job(invoice_report.invoice_report)
client_report_job = _bundle_job(client_report.client_report)
driver_report_job = _bundle_job(driver_report.driver_report, driver_id=driver_report.STANDARD_DRIVER_ID)
overview_report_job = _bundle_job(overview.overview_report)
top_performers_report_job = _bundle_job(top_performers.top_performers_report)
