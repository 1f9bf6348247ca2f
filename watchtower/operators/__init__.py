"""Keyed, ordered operators: windows, joins, patterns, deduplication and event tables.

All take and return DataFrames.  Ordered operators take ``by`` (the key columns) and
order rows by ``(ts, ingest_offset)`` unless told otherwise.
"""
