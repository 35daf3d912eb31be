"""Schemas, table readers and raw file parsers for the shop's feeds."""
