"""I/O for source tables, raw loan files, published outputs and scratch storage."""
