"""App-promotion channel metrics: sliding window counts, peaks and conversion rates."""

from shoptide.plans.promotion.channels import (
    channel_conversion,
    channel_promotion_backfill,
    channel_promotion_job,
    channel_promotion_peaks,
    channel_promotion_stream,
)

__all__ = [
    "channel_conversion",
    "channel_promotion_backfill",
    "channel_promotion_job",
    "channel_promotion_peaks",
    "channel_promotion_stream",
]
