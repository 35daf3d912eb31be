"""Cross-feed monitoring: hourly metrics, alerts and late-data audits."""

from shoptide.plans.operations.live import alert_messages_job, alert_messages_stream
from shoptide.plans.operations.overview import (
    alert_messages,
    operations_hourly_overview,
)
from shoptide.plans.operations.punctuality import (
    feed_disorder_audit,
    page_views_late_loss,
)

__all__ = [
    "alert_messages",
    "alert_messages_job",
    "alert_messages_stream",
    "feed_disorder_audit",
    "operations_hourly_overview",
    "page_views_late_loss",
]
