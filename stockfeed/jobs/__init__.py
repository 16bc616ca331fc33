"""Runs over captured tables: feed jobs, reports and the named queries."""
