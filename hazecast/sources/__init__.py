"""Readers for input tables, JSON response payloads, feature CSV exports and demo data."""
