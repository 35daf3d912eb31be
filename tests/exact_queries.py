"""Maps each query whose result can be expressed in SQL to its reference SQL."""

from shoptide.plans import (
    ads,
    ingest,
    items,
    logins,
    operations,
    orders,
    pages,
    payments,
    promotion,
    shopping,
    traffic,
    visitors,
)
from shoptide.plans.ads import check_sql as ads_sql
from shoptide.plans.ingest import check_sql as ingest_sql
from shoptide.plans.items import check_sql as items_sql
from shoptide.plans.logins import check_sql as logins_sql
from shoptide.plans.operations import check_sql as operations_sql
from shoptide.plans.orders import check_sql as orders_sql
from shoptide.plans.pages import check_sql as pages_sql
from shoptide.plans.payments import check_sql as payments_sql
from shoptide.plans.promotion import check_sql as promotion_sql
from shoptide.plans.shopping import check_sql as shopping_sql
from shoptide.plans.traffic import check_sql as traffic_sql
from shoptide.plans.visitors import check_sql as visitors_sql

EXACT_QUERIES = {
    items.hot_items_stream: items_sql.HOT_ITEMS,
    items.hot_items_sql_changelog_stream: items_sql.NET_CHANGELOG_ROWS,
    items.hot_items_on_time_stream: items_sql.HOT_ITEMS_ON_TIME,
    items.hot_items_report_stream: items_sql.HOT_ITEMS_ON_TIME_REPORT,
    items.hot_items_backfill: items_sql.HOT_ITEMS,
    items.hot_items_sql_backfill: items_sql.HOT_ITEMS,
    items.hot_items_rank_changes: items_sql.RANK_CHANGES,
    items.hot_item_streaks: items_sql.STREAKS,
    items.hot_items_per_category: items_sql.HOT_ITEMS_PER_CATEGORY,
    items.trending_items: items_sql.TRENDING_ITEMS,
    items.hot_items_without_blacklisted: items_sql.HOT_ITEMS_WITHOUT_BLACKLISTED,
    items.hot_items_report_from_csv: items_sql.HOT_ITEMS_REPORT,
    pages.hot_pages_stream: pages_sql.HOT_PAGES_WITHIN_LATENESS,
    pages.late_page_views_stream: pages_sql.LATE_VIEWS,
    pages.hot_pages_ranking_revisions_stream: pages_sql.RANKING_REVISIONS,
    pages.web_sessions_stream: pages_sql.WEB_SESSIONS,
    pages.page_transitions: pages_sql.PAGE_TRANSITIONS,
    pages.hot_pages_backfill: pages_sql.HOT_PAGES,
    pages.hot_pages_late_corrections: pages_sql.LATE_CORRECTIONS,
    traffic.page_views_hourly_stream: traffic_sql.HOURLY_PAGE_VIEWS,
    traffic.behavior_dashboard_stream: traffic_sql.HOURLY_DASHBOARD,
    traffic.page_views_hourly_backfill: traffic_sql.HOURLY_PAGE_VIEWS,
    traffic.traffic_rollup: traffic_sql.TRAFFIC_ROLLUP,
    visitors.unique_visitors_exact_stream: visitors_sql.HOURLY_VISITORS,
    visitors.unique_visitors_bitmap_stream: visitors_sql.HOURLY_BITMAP_VISITORS,
    visitors.unique_visitors_running_stream: visitors_sql.OPEN_HOUR_RUNNING_VISITORS,
    visitors.unique_visitors_bitmap_backfill: visitors_sql.HOURLY_BITMAP_VISITORS,
    visitors.unique_visitors_running: visitors_sql.RUNNING_VISITORS,
    visitors.unique_visitors_bitmap_error: visitors_sql.BITMAP_ERROR,
    visitors.rolling_active_visitors: visitors_sql.ROLLING_ACTIVE_VISITORS,
    visitors.visitor_retention: visitors_sql.RETENTION,
    visitors.visitor_sessions: visitors_sql.VISITOR_SESSIONS,
    ads.ad_click_filter_stream: ads_sql.FILTERED_CLICKS,
    ads.ad_clicks_by_province_stream: ads_sql.ACCEPTED_CLICKS_BY_PROVINCE,
    ads.ad_clicks_bounded_stream: ads_sql.BOUNDED_CLICKS,
    ads.ad_clicks_by_province_backfill: ads_sql.ALL_CLICKS_BY_PROVINCE,
    ads.ad_click_blacklist: ads_sql.BLACKLIST,
    ads.top_ads_by_province: ads_sql.TOP_ADS_BY_PROVINCE,
    ads.ad_fraud_bound_impact: ads_sql.FRAUD_BOUND_IMPACT,
    ads.ad_purchase_attribution: ads_sql.PURCHASE_ATTRIBUTION,
    promotion.channel_promotion_stream: promotion_sql.SLIDING_CHANNEL_COUNTS,
    promotion.channel_promotion_backfill: promotion_sql.SLIDING_CHANNEL_COUNTS,
    promotion.channel_promotion_peaks: promotion_sql.CHANNEL_PEAKS,
    promotion.channel_conversion: promotion_sql.CHANNEL_CONVERSION,
    logins.login_anomaly_scores: logins_sql.ANOMALY_SCORES,
    logins.login_failure_alerts_stream: logins_sql.ON_TIME_FAILURE_ALERTS,
    logins.login_takeover_stream: logins_sql.TAKEOVERS,
    logins.login_failure_alerts_backfill: logins_sql.FAILURE_ALERTS,
    logins.login_takeover_backfill: logins_sql.TAKEOVERS,
    logins.login_failure_episodes: logins_sql.FAILURE_EPISODES,
    logins.login_ip_spraying: logins_sql.IP_SPRAYING,
    logins.user_risk_daily: logins_sql.DAILY_USER_RISK,
    orders.order_timeout_stream: orders_sql.ORDER_OUTCOMES,
    orders.order_timeout_bounded_stream: orders_sql.BOUNDED_OUTCOMES,
    orders.order_timeout_late_repair: orders_sql.LATE_REPAIRS,
    orders.order_timeout_backfill: orders_sql.ORDER_WAITS,
    orders.open_orders_backlog: orders_sql.BACKLOG,
    orders.order_anomalies: orders_sql.ANOMALIES,
    payments.payment_reconciliation_stream: payments_sql.ONE_TO_ONE_PAIRS,
    payments.payment_reconciliation_bounded_stream: payments_sql.BOUNDED_PAIRS,
    payments.payment_receipt_interval_join_stream: payments_sql.ALL_PAIRS,
    payments.payment_reconciliation_backfill: payments_sql.ONE_TO_ONE_AUDIT,
    payments.payment_channel_health: payments_sql.CHANNEL_HEALTH,
    payments.reconciliation_breaks: payments_sql.BREAKS,
    payments.order_settlement: payments_sql.SETTLEMENT,
    shopping.cart_abandonment_stream: shopping_sql.ABANDONED_CARTS,
    shopping.purchase_funnel: shopping_sql.PURCHASE_FUNNEL,
    shopping.items_bought_together: shopping_sql.BOUGHT_TOGETHER,
    operations.operations_hourly_overview: operations_sql.HOURLY_OVERVIEW,
    operations.alert_messages: operations_sql.ALERT_MESSAGES,
    operations.alert_messages_stream: operations_sql.LIVE_ALERTS,
    operations.page_views_late_loss: operations_sql.LATE_DATA_LOSS,
    operations.feed_disorder_audit: operations_sql.FEED_OUT_OF_ORDER_STATS,
    ingest.behavior_dedup_stream: ingest_sql.DISTINCT_BEHAVIOR,
    ingest.load_behavior_csv: ingest_sql.LOADED_BEHAVIOR,
    ingest.load_ad_click_csv: ingest_sql.LOADED_AD_CLICKS,
    ingest.load_login_csv: ingest_sql.LOADED_LOGINS,
    ingest.load_order_csv: ingest_sql.LOADED_ORDERS,
    ingest.load_receipt_csv: ingest_sql.LOADED_RECEIPTS,
    ingest.load_access_log: ingest_sql.LOADED_REQUESTS,
    ingest.behavior_merge_new_files: ingest_sql.MERGED_ROWS_PER_DAY,
    ingest.order_state_upsert: ingest_sql.ORDER_STATES,
    ingest.page_views_hourly_upsert: ingest_sql.RESTATED_HOURLY_VIEWS,
    ingest.feed_quarantine: ingest_sql.REJECTED_LINES,
    ingest.feed_strict_load: ingest_sql.STRICT_LOAD_MANIFEST,
    ingest.feed_load_restart_stream: ingest_sql.LOAD_COUNTS_PER_FILE,
}
