"""Streaming jobs that rank hot items from the behaviour feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shoptide.operators.ranking import (
    changelog,
    top_n_by_views,
    render_reports,
    rerank,
    top_n,
)
from shoptide.operators.windows import (
    SlidingWindows,
    sliding_top_n,
    sum_spans,
    with_window_span,
)
from shoptide.plans.items.rankings import WINDOW_LENGTH, WINDOW_SLIDE, TOP_N
from shoptide.plans.items.report import write_report_text
from shoptide.sinks.upsert import merge_by_replacing
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import IS_VIEW
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.replay import Replay, get_stored_source
from shoptide.streaming.state import PackedWindows, count_in_state, get_single_scan_keys
from shoptide.streaming.steps import Step, process_in_arrival_order
from shoptide.workspace import cached, new_folder

RANKING_SCHEMA = "window_end_ms bigint, rank_no int, item_id bigint, views bigint"

# Rows with a `reject` reason are never ranked; they pass the filter only to be quarantined.
ITEM_COUNTS_STATEMENT = """
SELECT {keys}, item_id, {packed.counters} AS counters
FROM behavior_feed
WHERE behavior = 'pv' OR reject != ''
GROUP BY {keys}, item_id
"""

# Spark cannot rank a streaming DataFrame, so the next two statements run per micro-batch. Among
# items with identical counters, only the smallest ids can reach the top N. This statement avoids
# CTEs, which would stop Spark from reusing its cached result in the next one.
CANDIDATES_STATEMENT = """
SELECT window_end_ms, rank_no, item_id, views
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rank_no
    FROM (
        SELECT {packed.end_ms} AS window_end_ms, item_id, views
        FROM (
            SELECT *,
                   row_number() OVER (PARTITION BY period_end, counters ORDER BY item_id) AS copy_no
            FROM grown_counts
        ) AS alike
        LATERAL VIEW posexplode(counters) AS place, views
        WHERE copy_no <= :top AND views > 0
    ) AS counts
) AS ranked
WHERE rank_no <= :top
"""

# View counts never decrease, so only this batch's candidates can displace the current top N.
RERANKING_STATEMENT = """
WITH contenders AS (
    SELECT window_end_ms, item_id, max(views) AS views
    FROM (SELECT * FROM challengers UNION ALL SELECT * FROM listed_items)
    GROUP BY window_end_ms, item_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rank_no
    FROM contenders
)
SELECT window_end_ms, rank_no, item_id, views FROM ranked WHERE rank_no <= :top
"""


def hot_items_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
    max_delay: int | None = None,
) -> StreamJob:
    """Upsert the most viewed items of each sliding window into the `rankings` table.

    A window's ranking is created on its first view and updated by every later one, however late.
    Setting `max_delay` limits the allowed lateness, in seconds, so that old state can be evicted.
    """
    job = StreamJob(spark, output)
    views = job.intake(source, BEHAVIOR, ["item_id", "ts"], wanted=IS_VIEW)
    rankings = job.window_table(
        "rankings",
        RANKING_SCHEMA,
        slide,
        lambda current, candidates: rerank(current, candidates, "item_id", top),
    )
    packed = PackedWindows(SlidingWindows(length, slide))
    keys = get_single_scan_keys(max_delay)

    def count_views(events: DataFrame) -> DataFrame:
        return events.groupBy(*keys, "item_id").agg(
            expr(packed.counters).alias("counters")
        )

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        # Among items with identical counters, only the smallest ids can reach the top N.
        candidates = (
            top_n(updated_counts, ["period_end", "counters"], ["item_id"], top)
            .selectExpr(
                "period_end", "item_id", "posexplode(counters) AS (place, views)"
            )
            .selectExpr(f"{packed.end_ms} AS window_end_ms", "item_id", "views")
        )
        rankings.upsert(
            top_n_by_views(candidates.where("views > 0"), "item_id", top), batch_id
        )

    return count_in_state(job, views, packed, count_views, write_batch, max_delay, keys)


def hot_items_changelog_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
    max_delay: int | None = None,
) -> StreamJob:
    """Rank hot items with SQL and append each ranking change to the `changelog` table.

    `change` is -1 for a retraction and 1 for an insert. Replaying the changelog ordered by
    `batch_id`, then `change`, reproduces the `rankings` table.
    """
    packed = PackedWindows(SlidingWindows(length, slide))
    keys = get_single_scan_keys(max_delay)
    job = StreamJob(spark, output)
    feed = job.intake(
        source, BEHAVIOR, ["item_id", "ts"], keeps=["behavior"], wanted=IS_VIEW
    )
    merge_by_rank = merge_by_replacing("window_end_ms", "rank_no")
    rankings = job.window_table("rankings", RANKING_SCHEMA, slide, merge_by_rank)
    changelog_table = job.log_table(
        "changelog",
        f"batch_id bigint, change int, {RANKING_SCHEMA}",
        order=["change", "window_end_ms", "rank_no"],
    )

    def count_views(events: DataFrame) -> DataFrame:
        events.createOrReplaceTempView("behavior_feed")
        return spark.sql(
            ITEM_COUNTS_STATEMENT.format(keys=", ".join(keys), packed=packed)
        )

    def append_changes(updated_counts: DataFrame, batch_id: int) -> None:
        run_sql = partial(updated_counts.sparkSession.sql, args={"top": top})
        updated_counts.createOrReplaceTempView("grown_counts")
        with cached(run_sql(CANDIDATES_STATEMENT.format(packed=packed))) as candidates:
            candidates.createOrReplaceTempView("challengers")
            current = rankings.read_around(candidates)
            current.createOrReplaceTempView("listed_items")
            changes = changelog(current, run_sql(RERANKING_STATEMENT))
            changelog_table.append(
                changes.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
            )

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        # Write the changelog first and only once per batch: a retry may see updated rankings.
        if not changelog_table.has_batch(batch_id):
            append_changes(updated_counts, batch_id)
        inserts = (
            changelog_table.read_batches([batch_id])
            .where("change = 1")
            .drop("batch_id", "change")
        )
        rankings.upsert(inserts, batch_id)

    return count_in_state(job, feed, packed, count_views, write_batch, max_delay, keys)


def hot_items_on_time_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> StreamJob:
    """Append each window's ranking to the `rankings` table once, when the window closes.

    A window closes on the first view with an event time at or after its end. Late views count
    only towards their windows that are still open. State is kept for open windows only.
    """
    job = StreamJob(spark, output)
    rankings = job.log_table("rankings", RANKING_SCHEMA)
    return _rank_on_window_close(
        job,
        source,
        lambda step, final_rankings: step.append(rankings, final_rankings),
        SlidingWindows(length, slide),
        top,
    )


def hot_items_report_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> StreamJob:
    """Write one text report per window when it closes, as defined in `hot_items_on_time_job`.

    Reports are appended to the `reports` table and written in time order to UTF-8 files under
    `reports_text`, with one folder per micro-batch.
    """
    job = StreamJob(spark, output)
    reports = job.log_table("reports", "window_end_ms bigint, report string")

    def write_reports(step: Step, final_rankings: DataFrame) -> None:
        rendered = step.cache(render_reports(final_rankings, "item_id"))
        folder = f"{job.output}/reports_text/batch={step.number:09}"
        step.append(reports, rendered)
        step.write(partial(write_report_text, rendered, folder))

    return _rank_on_window_close(
        job, source, write_reports, SlidingWindows(length, slide), top
    )


def _rank_on_window_close(
    job: StreamJob,
    source: Source,
    publish: Callable[[Step, DataFrame], None],
    windows: SlidingWindows,
    top: int,
) -> StreamJob:
    views = job.intake(source, BEHAVIOR, ["item_id", "ts"], wanted=IS_VIEW)

    def process_step(step: Step) -> None:
        new_views = with_window_span(step.clocked(), windows, col("clock_ts"))
        spans = new_views.selectExpr("item_id", "first_end", "last_end", "1L AS views")
        spans = step.with_carried(spans)
        # The last step has only pre-aggregated spans from state and reads them once, so skip this.
        if not step.is_last:
            spans = step.cache(sum_spans(spans, ["item_id"], ["views"]))
        window_end_range = (step.since, step.until)
        publish(
            step,
            sliding_top_n(
                spans, windows, "item_id", top, ending=window_end_range, summed=True
            ),
        )
        step.carry(spans.where(col("last_end") > step.until))

    return process_in_arrival_order(job, {"views": views}, process_step)


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `hot_items_job` over the stored behaviour log and return its rankings."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    return (
        hot_items_job(spark, source, new_folder(spark, "hot-items"))
        .finish()
        .read("rankings")
    )


def hot_items_sql_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `hot_items_changelog_job` over the stored log and return the rows net of retractions."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    job = hot_items_changelog_job(
        spark, source, new_folder(spark, "hot-items")
    ).finish()
    return (
        job.read("changelog")
        .groupBy("window_end_ms", "rank_no", "item_id", "views")
        .agg(F.sum("change").alias("net"))
        .where("net != 0")
    )


def hot_items_on_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behaviour log through `hot_items_on_time_job` and return its rankings."""
    replay = Replay(spark, data_dir, BEHAVIOR)
    job = hot_items_on_time_job(spark, *replay.sources, new_folder(spark, "hot-items"))
    return replay.through(job).read("rankings")


def hot_items_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behaviour log through `hot_items_report_job` and return its reports."""
    replay = Replay(spark, data_dir, BEHAVIOR)
    job = hot_items_report_job(spark, *replay.sources, new_folder(spark, "hot-items"))
    return replay.through(job).read("reports")
