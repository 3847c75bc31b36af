"""Distributed statistics. Nothing in here is specific to clinical data."""
