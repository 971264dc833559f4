"""Relational building blocks: per-key picks, NOT IN joins, as-of lookups, span sums, calendars, copy expansion."""
