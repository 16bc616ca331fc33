"""Readers of the captured inputs and the dealer files, each with a declared schema."""

from stockfeed.sources.captures import (
    capture_dedupe,
    kept_captures,
    read_allowed_domains,
    read_dealer_rows,
    read_html_captures,
    read_json_captures,
    read_table,
)

__all__ = [
    "capture_dedupe",
    "kept_captures",
    "read_allowed_domains",
    "read_dealer_rows",
    "read_html_captures",
    "read_json_captures",
    "read_table",
]
