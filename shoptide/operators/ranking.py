"""Top-N rankings per group, ranking changelogs and text reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    desc,
    expr,
    format_string,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shoptide.functions.time import format_utc
from shoptide.session import get_parallelism

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Report templates for one window: a header with the window end time, one line per rank with
# the key's label, value and view count, and a closing separator.
_REPORT_HEADER = "=" * 35 + "\n窗口结束时间：%s.0\n"
_REPORT_LINE = "NO %s: %s = %s 热门度 = %s\n"
_REPORT_FOOTER = "=" * 31 + "\n\n"
_REPORT_LABELS = {"item_id": "商品ID", "url": "页面URL"}


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_cols`, with a 1-based `rank_no`.

    Spark applies limits of up to 1000 (by default) map-side, before the shuffle, so a skewed
    group sends only `n` rows per task to its reducer. For a larger `n`, each group is first
    salted by row hash into one bucket per task, and the limit is applied to each bucket.
    """
    if n < 1:
        raise ValueError("A top list needs at least one place.")
    spark = df.sparkSession
    if n > int(spark.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        salt = pmod(xxhash64(*df.columns), get_parallelism(spark))
        df = _rank_and_limit(df, [*group_cols, salt], order_cols, n)
    return _rank_and_limit(df, group_cols, order_cols, n)


def _rank_and_limit(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("rank_no", row_number().over(rank_window)).where(
        col("rank_no") <= n
    )


def top_n_by_views(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Return the top `n` rows by `views` per `window_end_ms`, breaking ties by ascending `key`."""
    return top_n(counts, ["window_end_ms"], [desc("views"), key], n)


def rerank(rankings: DataFrame, updates: DataFrame, key: str, n: int) -> DataFrame:
    """Merge `updates`, a ranking of only the keys whose views increased, into `rankings`.

    View counts never decrease, so an unranked key with no new views cannot enter the top `n`.
    """
    candidates = rankings.unionByName(updates).groupBy("window_end_ms", key)
    return top_n_by_views(candidates.agg(F.max("views").alias("views")), key, n)


def changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the diff from `before` to `after`: `change` is -1 to retract a row, 1 to insert it."""
    signed = before.withColumn("change", lit(-1)).unionByName(
        after.withColumn("change", lit(1))
    )
    net_changes = signed.groupBy(*before.columns).agg(
        F.sum("change").cast("int").alias("change")
    )
    return net_changes.where("change != 0")


def render_reports(rankings: DataFrame, key: str, *version_cols: str) -> DataFrame:
    """Format item or URL rankings as one text `report` per `window_end_ms` and `version_cols`."""
    line = format_string(
        _REPORT_LINE, "rank_no", lit(_REPORT_LABELS[key]), key, "views"
    )
    lines = sort_array(collect_list(struct("rank_no", line.alias("text"))))
    report = concat(
        format_string(_REPORT_HEADER, format_utc(expr("window_end_ms div 1000"))),
        array_join(lines["text"], ""),
        lit(_REPORT_FOOTER),
    )
    return rankings.groupBy("window_end_ms", *version_cols).agg(report.alias("report"))
