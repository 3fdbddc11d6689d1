"""Batch jobs. Each has a ``run`` entry point that takes folder paths and is safe to rerun after any interruption."""
