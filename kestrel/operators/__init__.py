"""Reusable relational steps (size-checked lookup joins, ranks, top-k,
profiles) and adapters for user-written code."""
