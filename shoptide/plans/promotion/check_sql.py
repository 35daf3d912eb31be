"""DuckDB reference queries that the tests use to validate the Spark promotion jobs."""

from shoptide.sources.check_sql import HOUR_END_MS, assign_windows_sql

_EVENTS_PER_SECOND = """(
    SELECT channel, behavior, floor(ts_ms / 1000)::BIGINT AS ts, count(*) AS events
    FROM promotion_log WHERE ts_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
    GROUP BY ALL
)"""

SLIDING_CHANNEL_COUNTS = f"""
SELECT window_end_ms, channel, behavior, sum(events)::BIGINT AS cnt
FROM {assign_windows_sql(_EVENTS_PER_SECOND, 3600, 3)} GROUP BY ALL
"""

CHANNEL_PEAKS = f"""
SELECT channel, behavior, (sum(cnt) // 1200)::BIGINT AS total_events, max(cnt) AS peak_events,
       first(window_end_ms ORDER BY cnt DESC, window_end_ms) AS peak_end_ms
FROM ({SLIDING_CHANNEL_COUNTS}) GROUP BY ALL
"""

CHANNEL_CONVERSION = f"""
SELECT {HOUR_END_MS} AS window_end_ms, channel,
       count(*) FILTER (behavior = 'CLICK') AS click_count,
       count(*) FILTER (behavior = 'INSTALL') AS installs,
       count(*) FILTER (behavior = 'REGISTER') AS registrations,
       count(*) FILTER (behavior = 'UNINSTALL') AS uninstalls,
       count(*) - click_count - installs - registrations - uninstalls AS other_events,
       installs / nullif(click_count, 0) AS install_rate,
       registrations / nullif(installs, 0) AS register_rate
FROM (SELECT *, ts_ms / 1000 AS ts FROM promotion_log WHERE ts_ms IS NOT NULL)
GROUP BY window_end_ms, channel
"""
