"""Relational operators over raw rows, the panel and the scores."""
