"""Outputs of a run: per-dealer CSV feeds, the image manifest and the quarantine table."""

from stockfeed.sinks.feed import (
    image_manifest,
    read_dealer_feeds,
    write_dealer_feeds,
    write_image_manifest,
    write_quarantine,
)

__all__ = [
    "image_manifest",
    "read_dealer_feeds",
    "write_dealer_feeds",
    "write_image_manifest",
    "write_quarantine",
]
