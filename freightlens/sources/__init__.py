"""Typed sources and sinks: tables, file listings, the request log, snapshots."""
