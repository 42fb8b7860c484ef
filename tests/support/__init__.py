"""Shared test data, assertion helpers and pure-Python reference implementations of the plans."""
