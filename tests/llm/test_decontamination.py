"""Tests that containment search matches a brute-force comparison of all item-document pairs."""

import random
import re
from unittest import mock

import pytest

from farebook.llm import decontamination, key_filter
from farebook.llm.decontamination import drop_contaminated, find_contamination
from farebook.llm.queries import benchmark_leaks
from tests.llm.corpus import documents, make_edge_case_rows, make_text, run_duckdb_query
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def reference_leaks(docs, items):
    shingled_items = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := shingle_set(text))
    ]
    scored_pairs = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.8}


@pytest.mark.parametrize("filter_bits", [key_filter.MOST_BITS, 64])
def test_finds_items_of_any_size_at_or_above_threshold(
    spark, frame, monkeypatch, filter_bits
):
    monkeypatch.setattr(key_filter, "MOST_BITS", filter_bits)
    rng = random.Random(1)
    items = [
        (size, make_text(-size, size)) for size in (5, 9, 14, 20, 21, 39, 54, 104, 404)
    ]
    docs = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        words = words[
            : round(4 + (len(words) - 4) * rng.choice([0.5, 0.75, 0.8, 0.85, 1]))
        ]
        middle = len(words) // 2
        # Overlapping the halves preserves every shingle, regardless of the gap between them.
        parts = rng.choice([[words], [words[: middle + 4], words[middle:]]])
        filler = [
            make_text(1_000 + 3 * doc_id + i, rng.randint(0, 300)) for i in range(3)
        ]
        segments = [
            filler[0],
            *(f"{' '.join(part)} {suffix}" for part, suffix in zip(parts, filler[1:])),
        ]
        docs.append((doc_id, " ".join(segments)))

    expected = reference_leaks(docs, items)
    assert 0.8 in {containment for *_, containment in expected} and len(expected) < len(
        docs
    )
    leaks_df = find_contamination(documents(spark, docs), frame(ITEM_SCHEMA, *items))
    assert_same_rows(leaks_df.drop("text_digest"), expected)


def test_shared_template_alone_does_not_generate_candidates(spark, frame):
    template = "which of the following statements is the most accurate one"
    items = [(item_id, f"{template} {make_text(item_id, 8)}") for item_id in range(50)]
    docs = [
        (doc_id, f"{make_text(100 + doc_id, 20)} {template}") for doc_id in range(20)
    ]
    docs.append((20, f"{make_text(200, 300)} {items[7][1]}"))
    with mock.patch.object(
        decontamination, "_verify", wraps=decontamination._verify
    ) as verify_spy:
        leaks_df = find_contamination(
            documents(spark, docs), frame(ITEM_SCHEMA, *items)
        )
    assert_same_rows(leaks_df.drop("text_digest"), [(20, 7, 1.0)])
    assert verify_spy.call_args.args[0].count() == 1


def test_handles_edge_case_documents_and_items(frame, odd_docs):
    suffix = " ".join(make_text(5, 50_000).split()[-20:])
    reformatted = suffix.upper().replace(" ", " —\n«")
    items = frame(
        ITEM_SCHEMA,
        *[
            (1, reformatted),
            (1, reformatted),
            (None, make_text(8, 30)),
            (3, make_text(9, 12)),
        ],
        *[(4, None), (5, ""), (6, "?!"), (7, "the same"), (8, "twice the same row")],
    )
    leaks_df = find_contamination(odd_docs, items).select("doc_id", "item_id")
    assert_same_rows(leaks_df, [(5, 1), (7, None), (None, 3), (6, 8)])

    clean_df = drop_contaminated(odd_docs, items)
    assert clean_df.columns == odd_docs.columns
    expected = [
        row for i, row in enumerate(make_edge_case_rows()) if i not in (4, 5, 6, 8, 9)
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_empty_corpus_or_benchmark_returns_no_leaks(frame, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, frame(ITEM_SCHEMA)).count() == len(
        make_edge_case_rows()
    )
    assert find_contamination(
        no_docs, frame(ITEM_SCHEMA, (1, make_text(1, 20)))
    ).isEmpty()


def test_job_matches_brute_force_reference(spark, data_dirs):
    docs = run_duckdb_query(
        data_dirs["sample"], "documents", "SELECT doc_id, text FROM documents"
    )
    expected = reference_leaks(
        docs, run_duckdb_query(data_dirs["sample"], "benchmark", "FROM benchmark")
    )
    assert expected
    assert_same_rows(benchmark_leaks(spark, data_dirs["sample"]), expected)
