"""Atomic writers for keyed tables, append-only tables and documents."""
