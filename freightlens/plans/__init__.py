"""One function per report, extract, listing, quality check or batch change.

Each plan takes a :class:`~freightlens.sources.tables.Tables` bundle and a
:class:`~freightlens.params.ReportParams` and returns a lazy DataFrame; each
batch change ``*_changes(t)`` returns a
:class:`~freightlens.operators.changes.ChangeResult` (report, new tables,
quarantined requests).  The ``*_job`` companions take ``(spark, root)``,
the folder holding the tables, and run with the standard parameters: report
jobs return their DataFrame, batch-change jobs publish a snapshot and return
its report, and report-bundle jobs write every result set and return the
written rows.
"""
