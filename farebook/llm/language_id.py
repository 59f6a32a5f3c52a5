"""Identify languages by their words, backing off to character n-grams for unseen words.

Implements the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word seen in any language
is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of
its longest known n-grams, backing off one length at a time. A text gets the mean of its word scores.

Some language always ranks first, even if the text's language is not in the model. Such texts are
detected by having far fewer known words than is typical for the predicted language.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.llm.tasks import (
    TASK_BYTES,
    bounded_slices,
    id_type,
    ragged_range,
    ship_package,
    repartition_for_parallelism,
    text_slices,
    select_texts,
    sanitize_text,
)
from farebook.llm.words import stretches
from farebook.operators.joins import splittable_join
from farebook.sources.scratch import materialize

UNDETERMINED = "und"
SAMPLE_BYTES = 16_000_000
MAX_NGRAM_SIZE = 4
MIN_SCORE = 0.5

# Pseudocount of known words added to every text, so that a few rare words do not penalize it.
_PRIOR_WORDS = 8
_CHARS_PER_BATCH = 1 << 16
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_LETTER, _MARK = 1, 2
# The shifts and multipliers of the SplitMix64 finalizer.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class LanguageModel:
    """Per-language log frequencies of words and of the character n-grams of space-padded words.

    ``counts`` has the columns ``size`` (0 for words), ``feature``, ``lang``, ``count`` and
    ``shared`` (the part of the count from words that occur in multiple texts). A feature missing
    from a language defaults to a tenth of the lowest frequency observable in the sample, so only
    the gains over that penalty are stored, in sparse form. Features are stored as sorted 64-bit
    hashes to allow vectorized lookups across many texts.
    """

    def __init__(self, counts: pa.Table, longest_gram: int):
        self._longest_gram = longest_gram
        totals = counts.group_by(["size", "lang"]).aggregate(
            [("count", "sum"), ("shared", "sum")]
        )
        word_sums = totals.filter(pc.field("size") == 0).sort_by("lang")
        self.languages = word_sums["lang"].to_pylist()
        self._usually_known = (
            word_sums["shared_sum"].to_numpy() / word_sums["count_sum"].to_numpy()
        )
        counts = counts.join(totals, ["size", "lang"])
        keys = _feature_hashes(counts["feature"]) + counts["size"].to_numpy().astype(
            np.uint64
        )
        order = np.argsort(keys)
        counts = counts.drop_columns("feature").take(order)
        self._keys, starts = np.unique(keys[order], return_index=True)
        self._bounds = np.append(starts, len(keys))
        self._language = pc.index_in(
            counts["lang"], word_sums["lang"].combine_chunks()
        ).to_numpy()
        total = counts["count_sum"].to_numpy()
        self._gain = np.log10(
            counts["count"].to_numpy() / total * 10 * total.max(initial=1)
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its likelihood, normalized over all languages.

        Words are not independent, so the mean score is scaled by the square root of the word count.
        The result is scaled down if the text has under half the known words expected for the
        language.
        """
        return self.predict_all([text])[0]

    def predict_all(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the ``predict`` result for each text. Texts are scored independently."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        word_counts, known_counts = np.zeros((2, len(texts)))
        gains = np.zeros((len(texts), len(self.languages)))
        chunks = [
            (row, chunk) for row, text in enumerate(texts) for chunk in stretches(text)
        ]
        sizes = np.array([len(chunk) + 1 for _, chunk in chunks])
        for batch_slice in bounded_slices(sizes, _CHARS_PER_BATCH):
            rows, contents = zip(*chunks[batch_slice])
            for totals, subtotals in zip(
                (word_counts, known_counts, gains), self._score(contents)
            ):
                np.add.at(totals, list(rows), subtotals)
        relative_gains = gains - gains.max(axis=1, keepdims=True)
        likelihoods = 10 ** (relative_gains / np.sqrt(word_counts.clip(1))[:, None])
        best_indices = gains.argmax(axis=1)
        known_threshold = word_counts * self._usually_known[best_indices] / 2
        coverage = (
            (known_counts + _PRIOR_WORDS) / (known_threshold + _PRIOR_WORDS)
        ).clip(max=1)
        scores = coverage * gains.any(axis=1) / likelihoods.sum(axis=1)
        return [
            (self.languages[lang_index] if count else UNDETERMINED, score)
            for count, lang_index, score in zip(
                word_counts, best_indices, scores.tolist()
            )
        ]

    def _score(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count, known word count and per-language gains."""
        chars, starts, lengths, text_indices = _locate_words(texts)
        gains = np.zeros((len(texts), len(self.languages)))

        def add_mean_gains(word_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
            """Add each word's mean gain over its known features; return a mask of unscored words."""
            rows = self._rows_of(keys)
            word_indices = word_indices[rows >= 0]
            rows = rows[rows >= 0]
            n_features = np.bincount(word_indices, minlength=len(starts))
            self._add_gains(
                gains, text_indices[word_indices], rows, 1 / n_features[word_indices]
            )
            return n_features == 0

        is_unseen = add_mean_gains(
            np.arange(len(starts)), _span_hashes(chars, starts, lengths)
        )
        unscored = np.flatnonzero(is_unseen)
        for size in range(self._longest_gram, 0, -1):
            ngram_counts = (lengths[unscored] + 3 - size).clip(0)
            offsets = ragged_range(starts[unscored] - 1, ngram_counts)
            keys = _span_hashes(
                chars, offsets, np.full(len(offsets), size)
            ) + np.uint64(size)
            unscored = unscored[
                add_mean_gains(unscored.repeat(ngram_counts), keys)[unscored]
            ]
        known_counts = np.bincount(text_indices[~is_unseen], minlength=len(texts))
        return np.bincount(text_indices, minlength=len(texts)), known_counts, gains

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the feature index of each key, or -1 if the key is unknown."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        rows = np.searchsorted(self._keys, unique_keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[rows] == unique_keys, rows, -1)[inverse]

    def _add_gains(
        self,
        gains: np.ndarray,
        text_indices: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        lengths = self._bounds[rows + 1] - self._bounds[rows]
        entries = ragged_range(self._bounds[rows], lengths)
        flat_indices = (
            text_indices.repeat(lengths) * len(self.languages) + self._language[entries]
        )
        weighted = self._gain[entries] * weights.repeat(lengths)
        gains += np.bincount(flat_indices, weighted, gains.size).reshape(gains.shape)


def fit_language_model(
    labelled_df: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    longest_gram: int = MAX_NGRAM_SIZE,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The ``sample_bytes`` budget is split equally across languages and filled with whole,
    deduplicated texts sampled by hash. A language whose texts all exceed its quota still gets one.
    Sampling bounds the size of the model, which stores every word and n-gram in the sample.
    """
    ship_package(labelled_df.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_freqs = defaultdict(Counter)
            doc_freqs = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                unique_words = set()
                for words in (
                    _WORD.findall(chunk.lower()) for chunk in stretches(text.as_py())
                ):
                    term_freqs[lang].update(words)
                    unique_words.update(words)
                doc_freqs[lang].update(unique_words)
            for lang, freqs in term_freqs.items():
                if freqs:
                    cols = {
                        "count": [*freqs.values()],
                        "texts": [*map(doc_freqs[lang].get, freqs)],
                    }
                    langs = pa.repeat(lang, len(freqs))
                    yield pa.record_batch({"lang": langs, "word": [*freqs], **cols})

    word_counts_df = (
        _sample_per_language(labelled_df, sample_bytes)
        .mapInArrow(count_words, "lang string, word string, count long, texts long")
        .groupBy("lang", "word")
        .agg(
            F.sum("count").alias("count"),
            F.expr("if(sum(texts) > 1, sum(count), 0) AS shared"),
        )
    )
    ngrams = F.expr(
        "regexp_extract_all(concat(' ', word, ' '), concat('(?=(.{', size, '}))'))"
    )
    features = F.when(F.col("size") > 0, ngrams).otherwise(F.array("word"))
    feature_counts_df = (
        word_counts_df.withColumn(
            "size", F.explode(F.sequence(F.lit(0), F.lit(longest_gram)))
        )
        .withColumn("feature", F.explode(features))
        .filter("feature != ' '")
        .groupBy("size", "feature", "lang")
        .agg(F.sum("count").alias("count"), F.sum("shared").alias("shared"))
    )
    return LanguageModel(feature_counts_df.toArrow(), longest_gram)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row of ``docs``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. A text with only unknown letters gets the first language with score 0, and other
    ties are also broken by language name. A text in an unsupported language gets the closest
    supported one, with a score that decreases with more unknown words. Texts are never truncated.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = _predict_batch(broadcast_model.value, batch["text"])
            yield predictions.add_column(0, "doc_id", batch["doc_id"])

    schema = f"doc_id {id_type(docs)}, lang_pred string, score double"
    return select_texts(docs).mapInArrow(predict_partition, schema)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language score is at least ``min_score``.

    A model with no languages cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _predict_batch(broadcast_model.value, batch["row"].field("text"))[
                "score"
            ]
            yield batch.filter(pc.greater_equal(scores, min_score))

    rows_df = repartition_for_parallelism(docs, "text").select(
        F.struct("*").alias("row")
    )
    return rows_df.mapInArrow(filter_partition, rows_df.schema).select("row.*")


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.RecordBatch:
    contents = texts.cast(pa.large_binary()).fill_null(b"")
    predictions = []
    for chunk in text_slices(contents, _CHARS_PER_BATCH):
        decoded = [
            content.decode(errors="replace") for content in contents[chunk].to_pylist()
        ]
        predictions += model.predict_all(decoded)
    return pa.RecordBatch.from_struct_array(pa.array(predictions, _PREDICTION_TYPE))


def _locate_words(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercase, space-padded words as code points, with starts, lengths and text indices."""
    lowered = [text.lower() for text in texts]
    chars = _code_points(f" {' '.join(lowered)} ")
    classes = _character_classes().take(chars)
    if (is_mark := classes == _MARK).any():
        # A combining mark is part of a word if its base character is.
        classes = classes[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(chars))))
        ]
    in_word = classes == _LETTER
    starts, ends = (1 + np.flatnonzero(np.diff(in_word))).reshape(-1, 2).T
    text_indices = np.searchsorted(
        np.cumsum([len(text) + 1 for text in lowered]), starts
    )
    return np.where(in_word, chars, ord(" ")), starts, ends - starts, text_indices


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a mark or neither."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in ((_LETTER, r"\p{L}+"), (_MARK, r"\p{M}+")):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _feature_hashes(features: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.utf8_length(features).to_numpy().astype(np.int64)
    hashes = np.empty(len(features), np.uint64)
    for chunk in bounded_slices(sizes, _CHARS_PER_BATCH):
        chars = _code_points("".join(features[chunk].to_numpy()))
        hashes[chunk] = _span_hashes(
            chars, np.cumsum(sizes[chunk]) - sizes[chunk], sizes[chunk]
        )
    return hashes


def _span_hashes(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty span by summing the hashes of its (offset, character) pairs."""
    indices = ragged_range(starts, lengths)
    terms = ((indices - starts.repeat(lengths)) << 32 | chars.take(indices)).view(
        np.uint64
    )
    for shift, multiplier in _HASH_MIX_STEPS:
        terms ^= terms >> np.uint64(shift)
        terms *= np.uint64(multiplier)
    terms ^= terms >> np.uint64(31)
    return np.add.reduceat(terms, np.cumsum(lengths) - lengths)


def _sample_per_language(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Downsample each language to about twice its quota before sorting to apply the exact limit."""
    df = labelled_df.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    df = df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")).withColumns(
        {"bytes": F.octet_length("text"), "draw": F.xxhash64("text") / 2.0**64 + 0.5}
    )
    totals_df = materialize(
        df.groupBy("lang").agg(
            F.sum("bytes").alias("total"), F.min("draw").alias("first_draw")
        )
    )
    n_languages, labelled_bytes = totals_df.agg(F.count("*"), F.sum("total")).first()
    quota = sample_bytes // max(1, n_languages)
    window = Window.partitionBy("lang").orderBy(F.col("bytes") > quota, "draw")
    return (
        splittable_join(df, totals_df, ["lang"], "inner")
        .filter(F.col("draw") <= F.col("first_draw") + 2 * quota / F.col("total"))
        .distinct()
        .withColumn("taken", F.sum("bytes").over(window))
        .filter((F.col("taken") <= quota) | (F.col("taken") == F.col("bytes")))
        .select("lang", "text")
        .repartition(min(sample_bytes, labelled_bytes or 0) // TASK_BYTES + 1)
    )
