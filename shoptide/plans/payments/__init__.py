"""Reconciliation of payments against provider receipts."""

from shoptide.plans.payments.live import (
    payment_receipt_interval_join_stream,
    payment_receipt_join_job,
    payment_reconciliation_bounded_job,
    payment_reconciliation_bounded_stream,
    payment_reconciliation_job,
    payment_reconciliation_stream,
)
from shoptide.plans.payments.reports import (
    order_settlement,
    payment_channel_health,
    payment_reconciliation_backfill,
    reconciliation_breaks,
)

__all__ = [
    "order_settlement",
    "payment_channel_health",
    "payment_receipt_interval_join_stream",
    "payment_receipt_join_job",
    "payment_reconciliation_backfill",
    "payment_reconciliation_bounded_job",
    "payment_reconciliation_bounded_stream",
    "payment_reconciliation_job",
    "payment_reconciliation_stream",
    "reconciliation_breaks",
]
