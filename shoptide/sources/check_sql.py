"""DuckDB subqueries that select each feed's valid records, used to verify job output."""

LOCAL_DAY = "(DATE '1970-01-01' + floor((ts + 28800) / 86400)::INT)"
HOUR_END_MS = "((floor(ts / 3600)::BIGINT + 1) * 3600000)"

VIEWS = "(SELECT * FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL)"
ITEM_VIEWS = f"(SELECT * FROM {VIEWS} WHERE item_id IS NOT NULL)"
USER_VIEWS = f"(SELECT * FROM {VIEWS} WHERE user_id IS NOT NULL)"

CLICKS = f"""(
    SELECT *,
           row_number() OVER (quota ORDER BY ts, seq) AS by_time,
           row_number() OVER (quota ORDER BY seq) AS by_arrival,
           count(*) OVER quota AS day_clicks
    FROM (SELECT *, {LOCAL_DAY} AS local_day FROM ad_click_log)
    WHERE ts IS NOT NULL AND user_id <> '' AND ad_id <> ''
    WINDOW quota AS (PARTITION BY user_id, ad_id, local_day)
)"""

LOGINS = """(
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS place
    FROM login_log WHERE ts IS NOT NULL AND user_id <> ''
)"""

ORDER_EVENTS = "(SELECT * FROM order_log WHERE ts IS NOT NULL AND order_id <> '')"

REQUESTS = r"""(
    SELECT seq, token[1] AS ip, token[2] AS user_id,
           epoch(try_strptime(token[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS ts,
           token[6] AS method, token[7] AS url,
           method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico|jpg)$') AS is_page_view
    FROM (SELECT seq, string_split(line, ' ') AS token FROM access_log)
    WHERE len(token) >= 7 AND ts IS NOT NULL
      AND regexp_full_match(token[4], '\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d')
)"""

PAGE_VIEWS = f"""(
    SELECT *, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS clock_ts
    FROM {REQUESTS} WHERE is_page_view
)"""

# Deduplicated lines with their raw `field` values, parsed `number` values and validation result.
VALIDATED_LINES = r"""(
    SELECT *,
           CASE WHEN width IS NULL THEN 'unknown_feed'
                WHEN field = [''] THEN 'empty_line'
                WHEN len(field) < width THEN 'too_few_fields'
                WHEN bad_number IS NOT NULL THEN 'bad_number' END AS reason
    FROM (
        SELECT *,
               CASE WHEN feed = 'behavior' AND number[1] IS NULL THEN 0
                    WHEN feed = 'behavior' AND number[2] IS NULL THEN 1
                    WHEN feed = 'behavior' AND try_cast(number[3] AS INT) IS NULL THEN 2
                    WHEN number[width] IS NULL THEN width - 1 END AS bad_number,
               number[width] AS ts
        FROM (
            SELECT *,
                   string_split(regexp_replace(line, '\r$', ''), ',') AS field,
                   [try_cast(regexp_extract(text, '^[+-]?[0-9]+$') AS BIGINT) FOR text IN field]
                       AS number,
                   CASE WHEN feed IN ('behavior', 'ad_click') THEN 5
                        WHEN feed IN ('login', 'order') THEN 4
                        WHEN feed = 'receipt' THEN 3 END AS width
            FROM (SELECT DISTINCT * FROM feed_lines)
        )
    )
)"""

LANDED_BEHAVIOR = f"""(
    SELECT number[1] AS user_id, number[2] AS item_id, number[3]::INT AS category_id,
           field[4] AS behavior, ts
    FROM {VALIDATED_LINES} WHERE feed = 'behavior' AND reason IS NULL
)"""


def assign_windows_sql(relation: str, window_seconds: int, slide_seconds: int) -> str:
    """Build SQL that emits each row once per window containing its `ts`, with `window_end_ms`."""
    return f"""(
        SELECT *, (floor(ts / {slide_seconds})::BIGINT + unnest(range(1, {window_seconds // slide_seconds + 1})))
                  * {slide_seconds * 1000} AS window_end_ms
        FROM {relation}
    )"""


def with_lag(relation: str) -> str:
    """Build SQL that adds `lag`: seconds behind the running maximum `ts` in arrival order."""
    return f"(SELECT *, max(ts) OVER (ORDER BY seq) - ts AS lag FROM {relation})"


def over(statement: str, **overrides: str) -> str:
    """Wrap `statement` in a subquery with CTEs that override the named tables."""
    ctes = ", ".join(
        f"{table} AS MATERIALIZED ({query})" for table, query in overrides.items()
    )
    return f"(WITH {ctes} SELECT * FROM ({statement}))"


def top_five_sql(windowed_views: str, key: str) -> str:
    """Build SQL for the top five values of `key` by row count in each window."""
    return f"""
        SELECT window_end_ms,
               row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, {key})::INT
                   AS rank_no,
               {key}, count(*) AS views
        FROM {windowed_views}
        GROUP BY window_end_ms, {key}
        QUALIFY rank_no <= 5
    """
