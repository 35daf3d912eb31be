"""Shared helpers for operators on document tables, which have `doc_id` and `text` columns."""

import sys
import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    struct,
    xxhash64,
)

from shoptide.operators.skew import broadcast_if_small
from shoptide.sources.tables import table_path

SPACE = ord(" ")


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_key() -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty())


def fold(num_folds: int) -> Column:
    """Assign each document a holdout fold that is deterministic across engines and runs."""
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the `docs` retained by `decisions` (`doc_id`, `text_key`, `kept`), with all columns.

    Rows are deduplicated by id and text. Only the keys of dropped or duplicate rows are joined,
    so the texts are not shuffled as long as those keys are small enough to broadcast.
    """
    flagged_keys = broadcast_if_small(
        decisions.groupBy("doc_id", "text_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
        .selectExpr("doc_id AS listed_id", "text_key AS listed_key", "kept")
    )
    keyed_docs = docs.select(
        "doc_id", text_key().alias("text_key"), struct("*").alias("row")
    )
    join_condition = expr("doc_id <=> listed_id AND text_key = listed_key")
    duplicate_docs = keyed_docs.join(
        flagged_keys.where("kept"), join_condition, "left_semi"
    )
    unflagged_docs = keyed_docs.join(flagged_keys, join_condition, "left_anti")
    return unflagged_docs.union(
        duplicate_docs.dropDuplicates(["doc_id", "text_key"])
    ).select("row.*")


def normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, with a single space around each word.

    A word is a run of letters and combining marks. Digits, punctuation and extra whitespace are
    removed, so a text with no letters becomes a single space.
    """
    lowered = text.lower() if any(map(str.isalpha, text)) else ""
    code_points = np.frombuffer(f" {lowered} ".encode("utf-32-le"), np.uint32)
    is_word_char = _word_char_mask().take(code_points)
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    keep_mask[0] = True
    return np.where(is_word_char, code_points, SPACE)[keep_mask]


@cache
def _word_char_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)
