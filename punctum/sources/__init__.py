"""Readers and writers: declared-schema table scans, partitioned Parquet, CSV."""
from punctum.sources.tables import SchemaMismatch, read_table, validate_schema

__all__ = [
    
    
    "SchemaMismatch", "read_table", "validate_schema",
    
]
