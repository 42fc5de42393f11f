"""Table schemas, table access, payload decoding and stored-table helpers."""
