"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pytest

from farebook.llm import credentials
from farebook.llm.credentials import (
    find_candidates,
    link_candidates,
    redact_secrets,
    scan_secrets,
)
from farebook.llm.queries import document_secrets
from tests.llm.corpus import documents, make_edge_case_rows, make_text
from tests.support import assert_same_rows

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
RANDOM_SECRET = "madeUp0madeUp1madeUp2/madeUp3+madeUp4xyz"
HEX = "0123456789abcdef" * 2

# Maps each input text to its expected (kind, value) findings.
CASES = {
    f"{ACCESS_KEY_ID} {RANDOM_SECRET}": [
        ("access", ACCESS_KEY_ID),
        ("random", RANDOM_SECRET),
    ],
    f"a checksum {RANDOM_SECRET} at https://files.example.com": [],
    f"{ACCESS_KEY_ID}\n\n{RANDOM_SECRET}": [("access", ACCESS_KEY_ID)],
    f"{ACCESS_KEY_ID}{' ' * 200}{RANDOM_SECRET}": [
        ("access", ACCESS_KEY_ID),
        ("random", RANDOM_SECRET),
    ],
    f"{RANDOM_SECRET}{' ' * 200}{ACCESS_KEY_ID}": [
        ("random", RANDOM_SECRET),
        ("access", ACCESS_KEY_ID),
    ],
    f"{ACCESS_KEY_ID}{' ' * 201}{RANDOM_SECRET}": [("access", ACCESS_KEY_ID)],
    "user = sam, host = db.example.com, 10.0.0.1": [],
    "pin: 4711": [],
    "😀 Server=db.example.com;Uid=sam;Pwd=h0rse!": [
        ("host", "db.example.com"),
        ("account", "sam"),
        ("passphrase", "h0rse!"),
    ],
    "[one]\nuser = sam\n[two]\npwd = horse": [],
    "postgres://sam:horse@10.0.0.1:5432/rides": [
        ("url_user", "sam"),
        ("url_password", "horse"),
        ("url", "10.0.0.1:5432"),
    ],
    f'login: sam API_KEY = "{HEX}"': [
        ("account", "sam"),
        ("assign", HEX),
        ("hex", HEX),
    ],
    "toKen = abcdefgh": [],
}


def reference_strong_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        [
            match
            for match in re.finditer(assign_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    formatted_spans = [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in spans
    ]
    return [len(matches) for matches in matches_by_kind], formatted_spans


def test_reports_weak_candidates_only_when_linked(spark):
    texts = list(CASES)
    for doc_id, spans in scan_secrets(
        documents(spark, list(enumerate(texts)))
    ).collect():
        text = texts[doc_id]
        assert [
            (span.kind, text[span.value_start : span.end]) for span in spans
        ] == CASES[text]


def test_link_count_scales_linearly_with_candidates(spark):
    dump = "\n".join(f"user=name{i:04} pwd=word{i:04}" for i in range(2_000))
    assert (
        link_candidates(find_candidates(documents(spark, [(1, dump)]))).count()
        < 20 * 2_000
    )


@pytest.mark.parametrize("all_keys_collide", [False, True])
def test_redaction_masks_only_secret_values(spark, monkeypatch, all_keys_collide):
    if all_keys_collide:
        monkeypatch.setattr(credentials, "set_apart", lambda df, *_: (df.limit(0), df))
    long_text = make_text(1, 50_000)
    redactions = {
        f'{long_text} user=sam token = "{HEX}" é': f'{long_text} user=[REDACTED] token = "[REDACTED]" é',
        f"😀 {ACCESS_KEY_ID}": "😀 [REDACTED]",
    }
    clean_rows = [(*row, -1) for row in make_edge_case_rows()]
    docs = documents(
        spark,
        clean_rows + [(None, text, 0) for text in redactions] * 2,
        ", n_chars long",
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = (
        clean_rows + [(None, text, len(text)) for text in redactions.values()] * 2
    )
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert {len(row.spans) for row in scan_secrets(redacted_df).collect()} == {0}


def test_empty_input_returns_no_findings(no_docs):
    assert scan_secrets(no_docs).isEmpty() and redact_secrets(no_docs).isEmpty()


def test_job_reports_all_strong_spans(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"=:'\" \né😀",
        "Token",
        "api_key",
        "passwd",
        "ab",
        "12345",
        ACCESS_KEY_ID,
        "AKIA1",
        HEX[:23],
    ]
    texts = [None, *CASES, *("".join(rng.choices(fragments, k=40)) for _ in range(300))]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_counts, expected_spans = reference_strong_spans(
            texts[row.doc_id] or ""
        )
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
