"""Login risk: failure alerts, account takeovers, attack rings and anomaly detection."""

from shoptide.plans.logins.anomalies import login_anomaly_scores
from shoptide.plans.logins.links import blacklist_proximity, login_attack_rings
from shoptide.plans.logins.live import (
    login_failure_alerts_job,
    login_failure_alerts_stream,
    login_takeover_job,
    login_takeover_stream,
)
from shoptide.plans.logins.reports import (
    login_failure_alerts_backfill,
    login_failure_episodes,
    login_ip_spraying,
    login_takeover_backfill,
    user_risk_daily,
)

__all__ = [
    "blacklist_proximity",
    "login_anomaly_scores",
    "login_attack_rings",
    "login_failure_alerts_backfill",
    "login_failure_alerts_job",
    "login_failure_alerts_stream",
    "login_failure_episodes",
    "login_ip_spraying",
    "login_takeover_backfill",
    "login_takeover_job",
    "login_takeover_stream",
    "user_risk_daily",
]
