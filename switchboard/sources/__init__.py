"""Input tables: declared schemas and readers."""

from switchboard.sources.tables import EXACT_CSV, SCHEMAS, read_path, read_table

__all__ = ["EXACT_CSV", "SCHEMAS", "read_path", "read_table"]
