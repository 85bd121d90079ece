"""Reading source tables: declared schemas, audits, JDBC and SQL text."""

from .tables import SchemaMismatch, Tables, load_tables, scan_table

__all__ = ["SchemaMismatch", "Tables", "load_tables", "scan_table"]
