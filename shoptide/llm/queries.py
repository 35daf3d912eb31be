"""Queries that run each operator on its full input table and reduce large outputs to checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from shoptide.llm import bpe
from shoptide.llm.chosen_path import jaccard_join
from shoptide.llm.digest_index import DigestIndex, deduplicate
from shoptide.llm.documents import fold, read_table, text_or_empty
from shoptide.llm.html import extract_main_text, learn_block_labeller
from shoptide.llm.language import identify_languages, train_language_model
from shoptide.llm.packing import tokenize_and_chunk, pack_chunks
from shoptide.llm.projections import cosine_join
from shoptide.llm.secret_scan import PATTERN_KINDS, find_secrets
from shoptide.llm.sharding import SlotMapStore, assign_shards, text_size
from shoptide.llm.toxicity import train_toxicity_model, score_toxicity
from shoptide.llm.vocabulary import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from shoptide.workspace import materialize_with_cleanup, materialize, scratch_folder

__all__ = [
    "bpe_round_trip",
    "exact_duplicates",
    "language_predictions",
    "near_duplicate_embeddings",
    "near_duplicate_texts",
    "packing_plan",
    "page_main_texts",
    "secret_findings",
    "shard_layout",
    "toxicity_scores",
]

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence and offset when packed into 2,048-token sequences."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(read_table(spark, data_dir), tokenizer_file)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and all its spans as `kind:start:end`.

    `base_sha256` is a checksum of the spans matched by the fixed regex patterns.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("novel"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by text using a fresh index and return the id to keep for each document."""
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    dedup_results = deduplicate(read_table(spark, data_dir), index, loads=2)
    checksum = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", checksum)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and component at Jaccard >= 0.8 on five-word shingles."""
    docs = read_table(spark, data_dir)
    return materialize_with_cleanup(
        spark, lambda: jaccard_join(docs).groups().drop("text_key")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    held_out = fold(5) == 0
    texts = _read_texts(spark, data_dir)
    model = train_toxicity_model(
        texts, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(texts.withColumn("held_out", held_out), model)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine similarity >= 0.9."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return materialize_with_cleanup(spark, lambda: cosine_join(embeddings).groups())


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position (`slot`) in one of eight shards balanced by byte size."""
    checksum = crc32(text_or_empty()).alias("text_crc32")
    doc_sizes = read_table(spark, data_dir).select(
        "doc_id", text_size().alias("size"), checksum
    )
    store = SlotMapStore(spark, scratch_folder(spark, "slot-maps"))
    return assign_shards(materialize(doc_sizes), store, shards=8).select(
        *doc_sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    held_out = fold(4) == 2
    model = train_language_model(read_table(spark, data_dir).where(~held_out))
    return identify_languages(
        _read_texts(spark, data_dir).withColumn("held_out", held_out), model
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its character count."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, learn_block_labeller(pages))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir).select("doc_id", "text")
