"""Orders: payment timeouts, backlog and anomalies."""

from shoptide.plans.orders.live import (
    order_timeout_bounded_job,
    order_timeout_bounded_stream,
    order_timeout_job,
    order_timeout_stream,
)
from shoptide.plans.orders.repair import order_timeout_late_repair
from shoptide.plans.orders.reports import (
    open_orders_backlog,
    order_anomalies,
    order_timeout_backfill,
    payment_delay_quantiles,
)

__all__ = [
    "open_orders_backlog",
    "order_anomalies",
    "order_timeout_backfill",
    "order_timeout_bounded_job",
    "order_timeout_bounded_stream",
    "order_timeout_job",
    "order_timeout_late_repair",
    "order_timeout_stream",
    "payment_delay_quantiles",
]
