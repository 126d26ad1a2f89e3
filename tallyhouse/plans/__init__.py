"""Predefined queries that take a session and a directory of staged feeds and return a DataFrame.

Each query builds only what it needs from the feeds and keeps no state between calls. Queries that
write output also take a ``target`` directory, which defaults to a new scratch directory.

``plans.directory`` registers the queries by name. ``sql/`` holds DuckDB SQL reference
implementations for most of them; see ``plans.cross_check``.
"""
