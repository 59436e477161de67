"""Scoring snapshot files as they arrive, with a saved selection model."""

__all__ = []
