"""Tests for language identification: reference scores and accuracy on held-out documents."""

import base64
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from farebook.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from farebook.llm.queries import document_languages, read_table
from tests.llm.corpus import documents, make_edge_case_rows, make_text, run_duckdb_query
from tests.support import assert_same_rows

LABEL_COLUMN_DDL = ", lang string"
TRAINING_ROWS = [
    (1, "the cat and the hat", "en"),
    (1, "the cat and the hat", "en"),
    (2, "die Katze hat Durst", "de"),
    (3, "unlabelled zzz", None),
    (4, None, "fr"),
    (5, "12345", "es"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS, LABEL_COLUMN_DDL))


def tokenize(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())


def extract_features(word, size):
    ngrams = (f" {word} "[i : i + size] for i in range(len(word) + 3 - size))
    return [ngram for ngram in ngrams if ngram != " "] if size else [word]


def reference_language_probabilities(text):
    """Compute each language's normalised likelihood from raw training feature counts."""
    samples = {"en": TRAINING_ROWS[0][1], "de": TRAINING_ROWS[2][1]}
    counts = defaultdict(Counter)
    for lang, sample in samples.items():
        for size in range(5):
            for word in tokenize(sample):
                counts[size, lang].update(extract_features(word, size))
    min_prob = 0.1 / max(table.total() for table in counts.values())
    log_scores = dict.fromkeys(samples, 0.0)
    for word in tokenize(text):
        for size in (0, 4, 3, 2, 1):
            tables = {lang: counts[size, lang] for lang in samples}
            known_features = [
                f
                for f in extract_features(word, size)
                if any(t[f] for t in tables.values())
            ]
            for lang, table in tables.items():
                probs = (
                    max(table[f] / table.total(), min_prob) for f in known_features
                )
                log_scores[lang] += sum(
                    math.log10(prob / min_prob) / len(known_features) for prob in probs
                )
            if known_features:
                break
    if not any(log_scores.values()):
        return defaultdict(float)
    odds = {
        lang: 10 ** (score / math.sqrt(len(tokenize(text))))
        for lang, score in log_scores.items()
    }
    return {lang: value / sum(odds.values()) for lang, value in odds.items()}


FRAGMENTS = [
    "the",
    "Katze",
    "hat",
    "and",
    "rst",
    "k",
    "x",
    " ",
    "\n",
    "7",
    "\u0301",
    "İ",
    "中",
    "𝐀",
]


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_batch_predictions_match_single_predictions_and_reference(model, texts):
    predictions = model.predict_all(texts)
    assert predictions == [model.predict(text) for text in texts]
    for text, (lang, score) in zip(texts, predictions):
        probs = reference_language_probabilities(text)
        assert (lang == "und") == (not tokenize(text))
        assert [probs[lang], max(probs.values())] == pytest.approx([score, score])


def test_excludes_languages_without_training_words(model):
    assert model.languages == ["de", "en"]


def test_scores_known_word_by_frequency_only(model):
    assert model.predict("HAT!") == ("de", pytest.approx((1 / 4) / (1 / 4 + 1 / 5)))


def test_unseen_word_backs_off_to_longest_known_ngrams(model):
    assert model.predict("Katzen")[0] == "de"
    # Most letters come from the German sample, but the only known 4-gram is English.
    assert model.predict("thekzdursi")[0] == "en"
    # Only the unigram "k" is known; no longer n-gram matches.
    assert model.predict("xkx")[0] == "de"


def test_texts_without_known_features_score_zero(model):
    predictions = [model.predict(text) for text in ("", "12 + 3 ½", "́", "中文")]
    assert predictions == [("und", 0), ("und", 0), ("und", 0), ("de", 0)]


def test_scores_long_text_without_truncation(model):
    assert model.predict("the " * 70_000 + "die Katze " * 70_000)[0] == "de"


def test_scores_all_edge_case_rows_and_drops_texts_without_letters(model, odd_docs):
    predictions = identify_languages(odd_docs, model).collect()
    assert_same_rows(
        [row[:1] for row in predictions], [row[:1] for row in make_edge_case_rows()]
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        2,
        3,
        4,
        10,
    }
    assert all(0 <= row.score <= 1 for row in predictions)

    filtered_df = filter_by_language_score(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    expected = [row for row in make_edge_case_rows() if row[0] not in (2, 3, 4, 10)]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, odd_docs
):
    empty_model = fit_language_model(documents(spark, [], LABEL_COLUMN_DDL))
    assert_same_rows(
        identify_languages(odd_docs, empty_model).drop("doc_id").distinct(),
        [("und", 0)],
    )
    assert (
        filter_by_language_score(odd_docs, empty_model).count()
        == len(make_edge_case_rows()) - 4
    )


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    words = [
        make_text(seed, 1) + make_text(-seed, 1) + "qqqq" for seed in range(1, 400)
    ]
    rows = [(0, word, "common") for word in words] + [(0, "ωμέγα " * 500, "rare")]
    small_model = fit_language_model(
        documents(spark, rows, LABEL_COLUMN_DDL), sample_bytes=1_000, longest_gram=0
    )
    known_words = {word for word in words if small_model.predict(word)[1] > 0}
    assert 400 < sum(map(len, known_words)) <= 500
    assert small_model.predict("Ωμέγα")[0] == "rare"


def test_filter_drops_unknown_languages_and_keeps_held_out_documents(spark, data_dirs):
    docs = read_table(spark, data_dirs["sample"], "documents")
    trained_model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    held_out_df = docs.filter("doc_id % 2 = 1")
    assert (
        filter_by_language_score(held_out_df, trained_model).count()
        == held_out_df.count()
    )

    # Synthetic inputs: an invented language, a base64 attachment, and two rare words.
    attachment = base64.encodebytes(random.Random(1).randbytes(3_000)).decode()
    outliers_df = documents(
        spark, [(1, make_text(1, 400)), (2, attachment), (3, "Whithering thwarting")]
    )
    assert [
        row.doc_id
        for row in filter_by_language_score(outliers_df, trained_model).collect()
    ] == [3]


def test_identifies_language_without_repeated_words(spark):
    rng = random.Random(1)

    def make_clauses(count):
        return "。".join(
            "".join(rng.choices("天地玄黄宇宙洪荒日月", k=12)) for _ in range(count)
        )

    rows = [(doc_id, make_clauses(20), "zh") for doc_id in range(20)]
    trained_model = fit_language_model(
        documents(spark, [*TRAINING_ROWS, *rows], LABEL_COLUMN_DDL)
    )
    assert trained_model.predict(make_clauses(500)) == ("zh", pytest.approx(1))


def test_job_is_accurate_on_held_out_documents(spark, data_dirs):
    labels = dict(
        run_duckdb_query(
            data_dirs["sample"], "documents", "SELECT doc_id, lang FROM documents"
        )
    )
    rows = document_languages(spark, data_dirs["sample"]).collect()
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    ]
    assert_same_rows([row[:2] for row in rows], expected_split)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
