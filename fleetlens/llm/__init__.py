"""Operators that prepare a text corpus for language model training.

Nothing else in fleetlens depends on this package. The operators accept any DataFrame with the
required columns; :mod:`fleetlens.llm.jobs` applies them to a directory of tables.
"""
