"""Composite jobs and the named queries, each a function of (spark, table folder)."""
