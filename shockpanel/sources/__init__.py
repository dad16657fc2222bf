"""Inputs and outputs: raw tables, export files and published tables."""
