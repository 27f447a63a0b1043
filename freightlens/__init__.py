"""freightlens: freight and billing analytics on Spark DataFrames.

The package turns the back-office tables of a freight carrier (shipments with
their items and documents, invoices with their lines, client accounts, staff
users and the log of change requests) into reports, extracts, listings,
data-quality findings and new table snapshots.

Layout:

* ``sources``   typed readers and writers (Parquet/CSV/JSON tables, file
                listings, the change-request log, snapshot publishing).
* ``functions`` column-level building blocks (exact rounding, text folding,
                name and contact normalisation, JSON body access).
* ``operators`` DataFrame-to-DataFrame operators (period/party/status/search
                filters, rollups and top-k, child nesting, validation rules,
                batch-change helpers).
* ``plans``     one function per report, extract, listing, quality check or
                batch change, each built from the operators above.
* ``streaming`` Structured Streaming jobs over the change-request log.
"""

__version__ = "0.1.0"
