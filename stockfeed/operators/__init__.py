"""Operators of the listing pipeline: page parsing, links, source mappings, dealers."""
