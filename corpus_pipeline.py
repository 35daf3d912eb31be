"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Stage outputs are materialized as Parquet, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves its input columns, including extra columns of any
name. Empty input produces empty output, and texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptide.llm.chosen_path import jaccard_join
from shoptide.llm.digest_index import DigestIndex, deduplicate
from shoptide.llm.documents import filter_by_decisions, read_table
from shoptide.llm.language import filter_known_languages, train_language_model
from shoptide.llm.packing import tokenize_and_chunk, pack_chunks
from shoptide.llm.secret_scan import redact_secrets
from shoptide.llm.vocabulary import BYTE_TOKENIZER, tokenizer_path
from shoptide.workspace import discard, materialize_with_cleanup, scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language appears anywhere in the `lang` column.

    Texts that are null, contain no letters or match no language are dropped. A document's own
    `lang` may be null, but if the whole column is null, all rows are dropped. Duplicate rows get
    the same result.
    """
    return filter_known_languages(docs, train_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest `doc_id`, or an arbitrary row if all ids are null.

    Null and empty texts are treated as equal.
    """
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    return filter_by_decisions(docs, deduplicate(docs, index))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster of near-duplicates.

    Clusters are connected components of pairs with a word 5-gram Jaccard similarity of at least
    0.8. Texts without words are not clustered and are kept. Duplicate rows are reduced to one. A
    row with a null id is kept only if all ids in its cluster are null.
    """
    return filter_by_decisions(
        docs, materialize_with_cleanup(spark, lambda: jaccard_join(docs).groups())
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids` and position in a 2,048-token sequence.

    All rows are packed, including duplicates; a null or empty text yields only the end-of-text
    token. Use `shoptide.llm.packing.assemble_sequences` to combine chunks into one row per sequence.
    """
    return pack_chunks(tokenize_and_chunk(docs, tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`, deleting intermediate results."""
    docs = source_df = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        if previous_df is not source_df:
            discard(previous_df)
    return docs
