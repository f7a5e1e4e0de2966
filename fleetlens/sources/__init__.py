"""Readers that load stored tables and raw text files into typed DataFrames."""
