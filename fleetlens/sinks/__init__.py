"""Append-only writers that add versions, rows or files and never delete existing data."""
