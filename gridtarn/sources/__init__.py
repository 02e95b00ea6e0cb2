"""I/O for source directories, tables, CSV exports, the catalog and scratch storage."""
