"""Detect credentials in text using regex patterns and a compression-based novelty score.

Identifiers and words compress well given the surrounding code and a dictionary of common
identifiers; random keys do not. Each long string in a sensitive context is compressed with its
surrounding text using a Zstandard dictionary, and reported if it adds most of a byte per character.
This catches key formats that no pattern covers. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shoptide.llm.documents import unique_column_name
from shoptide.llm.tasks import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_KEY_FORMATS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

_CANDIDATE_PATTERN = re.compile(r"(?<![\w+/-])[\w+/-]{16,}={0,2}", re.ASCII)
_WORD_CAPITALS_PATTERN = re.compile(
    r"[A-Z](?=[a-z]{2})|(?<![A-Za-z])[A-Z]{2,}(?![A-Za-z])"
)
_CONTEXT_CHARS = 48
_SURROUNDING_CHARS = 256
_CHUNK_CHARS = 64
_PREAMBLE_BYTES = 1024
_MIN_LETTERS = 3

# Text that directly precedes a secret: a credential name, an HTTP auth scheme or a URL username.
_SENSITIVE_CONTEXT_PATTERN = re.compile(
    r"""(?:(?:pass|pwd|secret|token|key|auth|credential|signature|session|cookie|salt)
            [\w.-]{0,24}["'\]]*(?:\s*[:=>(,]+|\sis|\s(?=["']))
        | \b(?:bearer|basic|password|passphrase|secret|token|key)\s
        | ://[^\s/:@]+:
        )\s*["'`]?\Z""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# Prefixes of JSON Web Tokens and of tokens issued by well-known services.
_ISSUER_PREFIXES = tuple(
    "AIza eyJ gho_ ghp_ github_pat_ glpat- hf_ sk- sk_ xox".split()
)

# Words that commonly appear in code and configuration identifiers.
COMMON_IDENTIFIERS = tuple(
    """access account address admin application argument authentication authorization backend
    bucket buffer builder cache callback certificate change client command config configuration
    connection container content context controller cookie create credential current customer
    database default delete development directory encode encryption endpoint environment example
    expire factory field format function generate handler header here identifier index insert
    instance internal length local login manager master message method name number object option
    parameter password path placeholder private production profile project property provider
    public random reference refresh register replace request resource response result sample
    secret security server service session setting signature source storage store string system
    template test token update user validate value variable version your""".split()
)


class Span(NamedTuple):
    """A finding's code point offsets (`end` is exclusive). The secret begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in a single text.

    `assign` is a value of six or more characters assigned to a password, secret, token or API key;
    `access` is a cloud access key id; `hex` is 24 or more hexadecimal digits. `novel` is a string
    of 16 or more characters in a sensitive context that adds at least `min_novelty` compressed
    bytes per character. Each kind is detected independently, so spans may overlap.
    """

    min_novelty: float = 0.72
    identifiers: Sequence[str] = COMMON_IDENTIFIERS

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start offset and then in `KINDS` order."""
        findings = [*_find_pattern_spans(text), *self._novel_spans(text)]
        return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that `text[start:end]` adds to its context.

        All occurrences of the string are removed from the context, since a repeated key would
        otherwise compress well. So that one threshold works for all candidates, capitalized words
        are lowercased (random capitals are preserved) and long strings are measured in chunks.
        """
        candidate = text[start:end]
        margin = _SURROUNDING_CHARS
        context = text[max(start - margin, 0) : end + margin].replace(candidate, "")
        context = _trim_partial_words(context, start > margin, end + margin < len(text))
        compressor, preamble = _build_compressor(tuple(self.identifiers))
        baseline = preamble + context.lower().encode()
        normalized = _WORD_CAPITALS_PATTERN.sub(
            lambda match: match[0].lower(), candidate
        ).encode()
        chunks = [
            normalized[i : i + _CHUNK_CHARS]
            for i in range(0, len(normalized), _CHUNK_CHARS)
        ]
        total_size = sum(len(compressor.compress(baseline + chunk)) for chunk in chunks)
        return (total_size - len(chunks) * len(compressor.compress(baseline))) / len(
            candidate
        )

    def _novel_spans(self, text: str) -> Iterator[Span]:
        candidates = (match.span() for match in _CANDIDATE_PATTERN.finditer(text))
        for start, end in (span for span in candidates if _is_sensitive(text, *span)):
            if self.novelty(text, start, end) >= self.min_novelty:
                yield Span("novel", start, end, start)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Replace the `text` column with the `spans` of its secrets; see `SecretScanner` and `Span`.

    Texts are scanned in full, in linear time. A null or empty text has no spans. Each row is
    scanned independently, including duplicates. Other columns pass through, except that an
    existing `spans` column is overwritten.
    """
    schema = "spans array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
    return map_texts(
        docs, lambda texts: ((scanner.spans(text),) for text in texts), schema
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `docs`, or each run of overlapping secrets, with `mask`.

    The variable name in an assignment is preserved. Null texts, texts without secrets and all
    other columns are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in scanner.spans(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redacted_col = unique_column_name(docs, "redacted")
    redacted_df = map_texts(
        docs,
        lambda texts: zip(map(redact, texts)),
        f"{redacted_col} string",
        keep_text=True,
    )
    return redacted_df.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Span("assign", *match.span(), match.start(1))
    for kind, pattern in _KEY_FORMATS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(), match.start())


def _is_sensitive(text: str, start: int, end: int) -> bool:
    """Check for a sensitive context or known token prefix, ignoring plain words and numbers."""
    candidate = text[start:end]
    if candidate.isalpha() and (candidate[1:].islower() or candidate.isupper()):
        return False
    if sum(map(str.isalpha, candidate)) < _MIN_LETTERS:
        return False
    context_match = _SENSITIVE_CONTEXT_PATTERN.search(
        text, max(start - _CONTEXT_CHARS, 0), start
    )
    return context_match is not None or candidate.startswith(_ISSUER_PREFIXES)


def _trim_partial_words(context: str, trim_start: bool, trim_end: bool) -> str:
    words = context.split()
    return " ".join(words[trim_start : len(words) - trim_end])


@lru_cache(maxsize=4)
def _build_compressor(
    identifiers: tuple[str, ...],
) -> tuple[zstandard.ZstdCompressor, bytes]:
    """Return a compressor with `identifiers` as its dictionary, and a preamble for its input.

    The dictionary only provides matches. The preamble supplies enough common letters for the
    entropy coder to give them short codes even with little context. It is reversed so that it is
    encoded as literals rather than as dictionary matches.
    """
    names = "_".join(identifiers).lower().encode()
    dictionary = zstandard.ZstdCompressionDict(
        names, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        level=19, dict_data=dictionary, write_content_size=False
    )
    return compressor, names[:_PREAMBLE_BYTES][::-1]
