"""Table schemas, readers, writers and load checks."""

from aislekit.sources.schemas import SCHEMAS, TEXT_LIMITS
from aislekit.sources.tables import read_csv, read_table, write_csv, write_table

__all__ = ["SCHEMAS", "TEXT_LIMITS", "read_table", "read_csv", "write_table", "write_csv"]
