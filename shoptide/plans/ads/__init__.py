"""Ad click jobs: fraud filtering, counts per province, attribution and a fraud model."""

from shoptide.plans.ads.fraud_model import click_fraud_model
from shoptide.plans.ads.live import (
    ad_click_filter_job,
    ad_click_filter_stream,
    ad_clicks_bounded_job,
    ad_clicks_bounded_stream,
    ad_clicks_by_province_job,
    ad_clicks_by_province_stream,
)
from shoptide.plans.ads.reports import (
    ad_click_blacklist,
    ad_clicks_by_province_backfill,
    ad_fraud_bound_impact,
    ad_purchase_attribution,
    top_ads_by_province,
)

__all__ = [
    "ad_click_blacklist",
    "ad_click_filter_job",
    "ad_click_filter_stream",
    "ad_clicks_bounded_job",
    "ad_clicks_bounded_stream",
    "ad_clicks_by_province_backfill",
    "ad_clicks_by_province_job",
    "ad_clicks_by_province_stream",
    "ad_fraud_bound_impact",
    "ad_purchase_attribution",
    "click_fraud_model",
    "top_ads_by_province",
]
