"""DataFrame operators: filters, rollups and top-k, nesting, validation, changes."""
