"""Spark jobs that turn captured sports feeds and sportsbook pages into analysis tables.

The package never fetches anything. Feed responses and pages arrive as rows of a
``captures`` table; every job here is a DataFrame transformation over that table
and the stored tables it maintains.
"""

__all__ = ["session"]
