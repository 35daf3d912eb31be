"""Parser for web server access logs: `ip user - dd/MM/yyyy:HH:mm:ss offset method url ...`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    split,
    try_to_timestamp,
    unix_seconds,
    when,
)

from shoptide.functions.evaluation import prevent_pushdown
from shoptide.sources.feeds import ACCESS
from shoptide.sources.tables import read_log

# Case-sensitive URL suffixes that identify a static asset rather than a page.
ASSET_SUFFIXES = (".css", ".js", ".png", ".ico", ".jpg")

_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}(:[0-9]{2}){3}\z"


def parse_requests(lines_df: DataFrame) -> DataFrame:
    """Add `ip`, `user_id`, `ts`, `method`, `url`, `is_page_view` and `reason` to log lines.

    Lines are split on each space. The offset token is ignored because the server always logs in
    UTC. `reason` is null for a valid line, otherwise 'too_few_tokens' or 'bad_time'. A page view
    is a GET request for anything other than a static asset.
    """
    tokens = col("tokens")
    requests_df = (
        lines_df.withColumn("tokens", prevent_pushdown(split("line", " ", 8)))
        .withColumns({"ip": get(tokens, 0), "user_id": get(tokens, 1)})
        .withColumn("ts", prevent_pushdown(_parse_epoch_seconds(get(tokens, 3))))
        .withColumns({"method": get(tokens, 5), "url": get(tokens, 6)})
    )
    is_asset = " OR ".join(f"endswith(url, '{suffix}')" for suffix in ASSET_SUFFIXES)
    return requests_df.drop("tokens").selectExpr(
        "*",
        f"method = 'GET' AND NOT ({is_asset}) AS is_page_view",
        "CASE WHEN url IS NULL THEN 'too_few_tokens' WHEN ts IS NULL THEN 'bad_time' END AS reason",
    )


def read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid page views from the stored access log as `seq`, `ip`, `ts` and `url`."""
    requests_df = parse_requests(read_log(spark, data_dir, ACCESS))
    return requests_df.where("is_page_view AND reason IS NULL").select(
        "seq", "ip", "ts", "url"
    )


def _parse_epoch_seconds(text: Column) -> Column:
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{_TIME_FORMAT}X"))
    return when(text.rlike(_TIME_PATTERN), unix_seconds(timestamp))
