"""Markdown reports about the data and the models."""
