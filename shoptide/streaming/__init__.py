"""Shared infrastructure for Structured Streaming jobs: ingestion, lifecycle, state and replay."""

from shoptide.streaming.intake import Source
from shoptide.streaming.job import StreamJob

__all__ = ["Source", "StreamJob"]
