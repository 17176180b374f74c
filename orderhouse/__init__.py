"""Validated, incremental loads of order feeds into a star schema, with downstream reports."""
