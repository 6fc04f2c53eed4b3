"""Operators built from DataFrame primitives: joins, merges, dedup, checks."""
