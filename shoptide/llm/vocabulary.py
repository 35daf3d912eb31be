"""Read byte-level BPE tokenizers stored in the JSON format of the `tokenizers` library."""

import os
from functools import cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Regex a byte-level pre-tokenizer uses to split text into words, unless its config disables it.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file (a few megabytes) so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def byte_level_alphabet() -> str:
    """Return the 256 characters that represent bytes in a byte-level vocabulary.

    Bytes that are visible Latin-1 characters map to themselves. The rest map, in order, to code
    points starting at 256.
    """
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        ch if ch.isprintable() and ch != " " else next(substitutes) for ch in characters
    )


def token_to_bytes(token: str) -> bytes:
    """Convert a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_code_point_to_byte_map()).encode("latin-1")


@cache
def _code_point_to_byte_map() -> dict[int, int]:
    return {ord(ch): byte for byte, ch in enumerate(byte_level_alphabet())}
