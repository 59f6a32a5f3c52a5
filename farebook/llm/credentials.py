"""Detect and redact credentials using pattern matching and proximity.

A credential has up to three parts: an identifier, a secret and an endpoint. Three strong patterns
are always reported. A user name, a random-looking string or a URL is harmless alone, so such weak
candidates are reported only when an interval join links them within one scope of their document.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farebook.llm.selection import set_apart
from farebook.llm.tasks import select_texts, sanitize_text
from farebook.operators.joins import splittable_join
from farebook.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE_CHARS = 200
MASK = "[REDACTED]"


class CredentialRule(NamedTuple):
    """A regex rule whose last group captures a value of at least ``shortest`` characters.

    A weak secret must be linked to a candidate whose role is in ``confirmed_by``.
    """

    name: str
    role: str
    pattern: str
    shortest: int
    is_strong: bool = False
    confirmed_by: tuple[str, ...] = (IDENTIFIER, ENDPOINT)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"'<>\[\],;&]+)"""
_TOKEN_CHAR = r"[\w+/-]"
_MIXED_CHARS_LOOKAHEAD = (
    rf"(?={_TOKEN_CHAR}*?[A-Z])(?={_TOKEN_CHAR}*?[a-z])(?={_TOKEN_CHAR}*?\d)"
)
_HOST = r"([\w.-]+(?::\d+)?)"

# Rules in precedence order, which breaks ties between spans with the same start.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        6,
        is_strong=True,
    ),
    CredentialRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", 20, is_strong=True),
    CredentialRule("hex", SECRET, r"([0-9a-f]{24,})", 24, is_strong=True),
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:user|client|account|app|key)[_-]?s?id)"
        rf"{_ASSIGNMENT}{_VALUE}",
        2,
    ),
    CredentialRule("url_user", IDENTIFIER, r"(?<=://)([^\s:/@\[]+)(?=:[^\s/@]+@)", 1),
    CredentialRule(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key){_ASSIGNMENT}{_VALUE}",
        4,
    ),
    CredentialRule("url_password", SECRET, r"://[^\s:/@\[]+:([^\s/@]+)(?=@)", 1),
    CredentialRule(
        "random",
        SECRET,
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}}){_MIXED_CHARS_LOOKAHEAD}({_TOKEN_CHAR}+=*)",
        20,
        confirmed_by=(IDENTIFIER,),
    ),
    CredentialRule("url", ENDPOINT, rf"://(?:[^\s/@]*@)?{_HOST}", 2),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server){_ASSIGNMENT}{_HOST}",
        2,
    ),
    CredentialRule(
        "address", ENDPOINT, r"(?<![\d.])((?:\d{1,3}\.){3}\d{1,3}(?::\d+)?)(?!\.?\d)", 7
    ),
)
STRONG_KINDS = [rule.name for rule in CREDENTIAL_RULES if rule.is_strong]

_COMPILED_RULES = [
    (rule, re.compile(rule.pattern, re.ASCII)) for rule in CREDENTIAL_RULES
]
# Only texts that match this pattern can have findings, so most texts can be skipped.
_PREFILTER_PATTERN = r"[:=]|AKIA|[0-9a-f]{24}"
# A blank line or a config section header starts a new scope.
_SCOPE_BOUNDARY = re.compile(r"\n(?=[ \t\r]*\n|\[[\w .-]+\][ \t\r]*\n)")
_CANDIDATE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "scope": pa.int32(),
        "kind": pa.string(),
        "start": pa.int32(),
        "value_start": pa.int32(),
        "end": pa.int32(),
    }
)
_SPAN_COLUMNS = ["kind", "start", "value_start", "end"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return the candidate spans in each distinct text, keyed by text ``digest`` and ``scope``.

    Each rule's matches are leftmost and non-overlapping. Offsets are in code points, and the end
    is exclusive. A strong span covers the whole match; a weak span covers only the value. Weak
    candidates are dropped if an earlier rule matched the same value span.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (digest.as_py(), *candidate)
                for digest, text in zip(batch["digest"], batch["text"])
                for candidate in _iter_candidates(text.as_py())
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_CANDIDATE_SCHEMA))
            )

    texts = select_texts(docs).filter(F.col("text").rlike(_PREFILTER_PATTERN))
    keyed = texts.select(_text_digest().alias("digest"), "text")
    return keyed.mapInArrow(
        scan_batches, from_arrow_schema(_CANDIDATE_SCHEMA)
    ).distinct()


def link_candidates(
    candidates: DataFrame, max_gap: int = MAX_LINK_DISTANCE_CHARS
) -> DataFrame:
    """Pair each ``secret`` with every non-secret ``partner`` within ``max_gap`` in its scope.

    The range join uses bins of ``max_gap`` characters. Each bin holds only a few spans, so the join
    scales linearly with the candidate count, even for a text that is one long list of credentials.
    """

    def explode_bins(padding: int) -> Column:
        start = F.col("start") - padding
        end = F.col("end") + padding
        return F.explode(
            F.sequence(F.floor(start / max_gap), F.floor(end / max_gap))
        ).alias("cell")

    is_secret = F.col("kind").isin(
        [rule.name for rule in CREDENTIAL_RULES if rule.role == SECRET]
    )
    span = F.struct(*_SPAN_COLUMNS)
    secrets = candidates.filter(is_secret).select(
        "digest", "scope", explode_bins(max_gap), span.alias("secret")
    )
    non_secrets = candidates.filter(~is_secret).select(
        "digest", "scope", explode_bins(0), span.alias("partner")
    )
    gap = F.expr(
        "greatest(secret.value_start - partner.end, partner.value_start - secret.end)"
    )
    in_range = gap.between(0, max_gap)
    joined = splittable_join(
        secrets, non_secrets, ["digest", "scope", "cell"], "inner", in_range
    )
    return joined.select("digest", "secret", "partner").distinct()


def scan_secrets(docs: DataFrame, max_gap: int = MAX_LINK_DISTANCE_CHARS) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, sorted by start and rule precedence.

    Strong spans are always reported. A weak secret is reported if a linked candidate confirms it,
    and a weak identifier or endpoint if it is linked to a reported secret. Null texts have no
    spans. Texts are scanned in full regardless of length. Null and duplicate ids are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    keyed = docs.select("doc_id", _text_digest().alias("digest"))
    joined = splittable_join(keyed, _find_reported_spans(docs, max_gap), ["digest"])
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, max_gap: int = MAX_LINK_DISTANCE_CHARS, mask: str = MASK
) -> DataFrame:
    """Replace the values that ``scan_secrets`` reports in ``text`` with ``mask``, keeping all rows.

    Overlapping values are merged into one mask. If present, ``n_chars`` is recomputed for redacted
    texts.
    """

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _mask(text.as_py(), spans.as_py(), mask) if spans.is_valid else None
                for text, spans in zip(batch["text"], batch["spans"])
            ]
            yield pa.record_batch(
                {"row": batch["row"], "text": pa.array(texts, pa.string())}
            )

    reported = materialize(_find_reported_spans(docs, max_gap))
    clean, affected = set_apart(
        docs, F.xxhash64(_text_digest()), reported.select(F.xxhash64("digest"))
    )
    wrapped = affected.select(
        F.struct("*").alias("row"), _text_digest().alias("digest")
    )
    joined = splittable_join(wrapped, reported, ["digest"])
    joined = joined.select("row", sanitize_text("row.text").alias("text"), "spans")
    redacted = joined.mapInArrow(
        redact_batches, joined.drop("spans").schema.toNullable()
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    for name, new_value in (("text", F.col("text")), ("n_chars", F.length("text"))):
        if name in columns:
            columns[name] = F.coalesce(
                new_value.cast(docs.schema[name].dataType), columns[name]
            )
    return clean.union(redacted.select(*columns.values()))


def _find_reported_spans(docs: DataFrame, max_gap: int) -> DataFrame:
    """Return ``spans`` for each ``digest`` with findings. Array size is bounded by text length."""
    candidates = materialize(find_candidates(docs))
    links = link_candidates(candidates, max_gap)
    confirming_pairs = [
        f"{secret_rule.name} {linked_rule.name}"
        for secret_rule in CREDENTIAL_RULES
        for linked_rule in CREDENTIAL_RULES
        if secret_rule.role == SECRET and linked_rule.role in secret_rule.confirmed_by
    ]
    is_confirmed = F.concat_ws(" ", "secret.kind", "partner.kind").isin(
        confirming_pairs
    )
    credentials = (
        links.groupBy("digest", "secret")
        .agg(
            F.bool_or(is_confirmed).alias("sure"),
            F.collect_list("partner").alias("partners"),
        )
        .filter("sure")
    )
    linked = credentials.select(
        "digest", F.inline(F.array_append("partners", F.col("secret")))
    )
    strong = candidates.filter(F.col("kind").isin(STRONG_KINDS)).select(
        "digest", *_SPAN_COLUMNS
    )
    precedence = F.array_position(
        F.lit([rule.name for rule in CREDENTIAL_RULES]), F.col("kind")
    )
    sortable_span = F.struct(
        "start", precedence, F.struct(*_SPAN_COLUMNS).alias("span")
    )
    return (
        strong.union(linked)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(sortable_span))["span"].alias("spans"))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _iter_candidates(text: str) -> Iterator[tuple[int, str, int, int, int]]:
    scope_boundaries = [boundary.start() for boundary in _SCOPE_BOUNDARY.finditer(text)]
    seen_spans = set()
    for rule, pattern in _COMPILED_RULES:
        for match in pattern.finditer(text):
            value_start, end = span = match.span(pattern.groups)
            if end - value_start >= rule.shortest and (
                rule.is_strong or span not in seen_spans
            ):
                seen_spans.add(span)
                start = match.start() if rule.is_strong else value_start
                yield bisect_right(
                    scope_boundaries, start
                ), rule.name, start, value_start, end


def _mask(text: str, spans: list[dict], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span["value_start"], span["end"]) for span in spans):
        if start >= cursor:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
