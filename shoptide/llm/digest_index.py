"""Exact deduplication against a persistent index of text digests, using only the DataFrame API.

The index is a Parquet table bucketed and sorted by digest. New data is aggregated to one row per
digest, filtered against the index with a sort-merge anti-join and appended. The index itself is
never shuffled, so a load costs one index scan regardless of its size. Texts are never shuffled.
"""

import hashlib
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha2, unhex

from shoptide import files
from shoptide.llm.documents import text_key, text_or_empty
from shoptide.llm.spreading import join_groups, collect_salts
from shoptide.session import get_parallelism
from shoptide.workspace import materialize


def compute_digests(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `text_key` and the SHA-256 `digest` of its raw text."""
    digest = unhex(sha2(text_or_empty(), 256))
    return materialize(
        docs.select("doc_id", text_key().alias("text_key"), digest.alias("digest"))
    )


class DigestIndex:
    """A persistent mapping from each text's `digest` to the `keep_id` of the retained document.

    Reopening an `index_dir`, even from another session, reuses its existing entries. The number of
    `buckets` is fixed at creation; use `rewritten` to rebucket an index that outgrows it. Only one
    writer is supported at a time. Loads are idempotent, so they are safe to retry or repeat.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        location = f"{index_dir}/entries"
        self._table = f"digests_{hashlib.sha256(files.to_uri(spark, location).encode()).hexdigest()}"
        if not files.exists(spark, f"{index_dir}/buckets"):
            files.write_text_file(spark, f"{location}/_CREATED", "")
            files.write_text_file(
                spark, f"{index_dir}/buckets", str(buckets or get_parallelism(spark))
            )
        self.buckets = int(files.read_text_file(spark, f"{index_dir}/buckets"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint)"
            f" USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            " LOCATION {location}",
            location=files.qualify_path(spark, location),
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return one entry per digest not yet indexed, with its largest `doc_id` as `keep_id`."""
        candidates = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        return self._merge_with_entries(candidates, "left_anti")

    def append(self, digests: DataFrame) -> None:
        """Insert the `digests` that are not yet in the index."""
        self.unseen(digests).write.insertInto(self._table)

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Add `keep_id`, `kept` and `group_size` (within this input) to already indexed `digests`."""
        groups = digests.groupBy("digest").agg(
            count("*").alias("group_size"), collect_salts("doc_id")
        )
        joined = join_groups(
            digests, self._merge_with_entries(groups, "inner"), "digest", "doc_id"
        )
        return joined.withColumn("kept", expr("doc_id <=> keep_id"))

    def rewritten(self, target_dir: str, buckets: int | None = None) -> "DigestIndex":
        """Compact the index into `target_dir`, one file per bucket, optionally with more `buckets`.

        Every load adds a file to each bucket, so compact periodically and switch to the returned
        copy. This index is unchanged, and a failed compaction can be retried in the same directory.
        """
        compacted = DigestIndex(self._spark, target_dir, buckets or self.buckets)
        compacted.append(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return compacted

    def _merge_with_entries(self, groups: DataFrame, how: str) -> DataFrame:
        copartitioned = groups.repartition(self.buckets, "digest")
        return copartitioned.join(self.entries().hint("merge"), "digest", how)


def deduplicate(docs: DataFrame, index: DigestIndex, loads: int = 1) -> DataFrame:
    """Add `docs` to `index` and return a keep/drop decision per row; see `DigestIndex.verdicts`.

    For an already indexed text, the earlier document is retained. Among new duplicates, the largest
    `doc_id` is retained. A backfill can be split into several `loads`, each committed separately;
    they run in descending id order, so the number of loads does not affect the result.

    Null text is treated as empty. A row with a null id is kept only if no duplicate has an id.
    Rows with the same id and text each count towards `group_size` and get the same decision.
    Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    digests = compute_digests(docs)
    probabilities = [load / loads for load in range(1, loads)]
    boundaries = (
        digests.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
    )
    range_key = coalesce(col("doc_id").cast("double"), lit(float("-inf")))
    for upper, lower in pairwise(
        [float("inf"), *sorted(set(boundaries), reverse=True), float("-inf")]
    ):
        index.append(digests.where((range_key >= lower) & (range_key < upper)))
    return index.verdicts(digests)
