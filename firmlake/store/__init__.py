"""Storage layer for tables, published outputs, the run log, cursors and scratch space."""
