"""Tokenize texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farebook.llm.tasks import ragged_range, release_memory, text_slices

# Dtype of the token ids stored in the operators' binary output columns.
ID_TYPE = np.dtype("<u4")

SLICE_BYTES = 1 << 21
MAX_CACHED_WORDS = 800_000
MAX_CACHED_BYTES = 1 << 25
_WORDS_PER_CALL = 1_000
_WORDS_PER_GATHER = 1 << 15

# Normalizers and pre-tokenizers known to use no context across ``_find_word_starts`` boundaries.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_WORDWISE_CONFIGS = (
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWER_CASE_STEPS},
        {"type": "Sequence", "pretokenizers": _WORD_STEPS},
    ),
)

# Words these configs never split or recompose: an optional space, then Latin-1 or Cyrillic letters.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

_BYTES = np.arange(256)
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(_BYTES, list(_PUNCTUATION.encode()))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_MAY_START_WHITESPACE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_VISIBLE = (_BYTES > 0x20) & ~_MAY_START_WHITESPACE


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_documents(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the doc ids, concatenated token ids and token counts of each size-bounded chunk.

    ``end_id`` is appended to every document. No other special tokens are added.
    """
    release_memory()
    encoder = _get_encoder(definition)
    for batch in batches:
        for chunk in text_slices(batch["text"], SLICE_BYTES):
            ids, counts = encoder.encode(batch["text"][chunk])
            yield batch["doc_id"][chunk], np.insert(
                ids, np.cumsum(counts), end_id
            ), counts + 1


class WordwiseEncoder:
    """Tokenizer wrapper that caches token ids per word and produces identical output.

    Texts are split only where the tokenizer would split them anyway. If the tokenizer's config is
    not known to support this, texts are encoded whole instead.
    """

    def __init__(self, definition: str, remembered_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _supports_wordwise_encoding(json.loads(definition))
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        texts = texts.cast(pa.large_string())
        _, offset_buffer, content = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        content = content[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_start = np.zeros(len(content) + 1, bool)
        if self._wordwise:
            is_start[:-1] = _find_word_starts(np.frombuffer(content, np.uint8))
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), content
        )

        ids = [np.empty(0, ID_TYPE)]
        counts = np.zeros(len(starts), np.int64)
        for chunk in text_slices(words, SLICE_BYTES):
            cache_indices = self._look_up(words[chunk])
            for i in range(0, len(cache_indices), _WORDS_PER_GATHER):
                entries = cache_indices[i : i + _WORDS_PER_GATHER]
                lengths = self._bounds[entries + 1] - self._bounds[entries]
                counts[1 + chunk.start + i :][: len(entries)] = lengths
                ids.append(self._ids[ragged_range(self._bounds[entries], lengths)])
        token_offsets = np.cumsum(counts, out=counts)
        return np.concatenate(ids), np.diff(
            token_offsets[np.searchsorted(starts, offsets)]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        # Frequent words tend to be cached first, so evict the newer half.
        while (
            len(self._words) > self._remembered_words
            or self._words.nbytes > MAX_CACHED_BYTES
        ):
            new_size = len(self._words) // 2
            self._words, self._bounds = (
                self._words[:new_size],
                self._bounds[: new_size + 1],
            )
        # Build the hash table from the distinct input words and probe it with the larger cache.
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, encoded.dictionary)
        indices = np.full(len(encoded.dictionary), -1, np.int32)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        is_plain = pc.match_substring_regex(
            encoded.dictionary.take(misses), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._wordwise
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        indices[np.append(plain_misses, other_misses)] = len(self._words) + np.arange(
            len(misses)
        )
        self._learn(
            encoded.dictionary.take(plain_misses), encoded.dictionary.take(other_misses)
        )
        release_memory()
        return indices[encoded.indices.to_numpy()]

    def _learn(self, plain_words: pa.Array, other_words: pa.Array) -> None:
        ids = [self._ids[: self._bounds[-1]]]
        bounds = [self._bounds]
        for words, encode in (
            (plain_words, self._encode_plain),
            (other_words, self._encode_any),
        ):
            for start in range(0, len(words), _WORDS_PER_CALL):
                new_ids, counts = encode(
                    words[start : start + _WORDS_PER_CALL].to_pylist()
                )
                ids.append(np.array(new_ids, ID_TYPE))
                bounds.append(bounds[-1][-1] + np.cumsum(counts))
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(bounds)

    def _encode_any(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )

    def _encode_plain(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Call the model directly, since normalization and pre-tokenization dominate runtime."""
        lines = "\n".join(words)
        if self._tokenizer.normalizer is not None:
            lines = lines.replace(" ", "").lower()
        mapped = lines.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        tokens = [
            *map(
                self._tokenizer.model.tokenize,
                mapped.split("\n".translate(_BYTE_TO_CODE_POINT)),
            )
        ]
        return [token.id for word in tokens for token in word], np.array(
            [*map(len, tokens)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordwiseEncoder:
    return WordwiseEncoder(definition)


def _supports_wordwise_encoding(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        uses_context = any(
            token[key] for key in ("lstrip", "rstrip", "single_word", "normalized")
        )
        text = token["content"]
        return not (uses_context or text.isalpha()) and set(text).isdisjoint(
            f" \n{_PUNCTUATION}"
        )

    return (
        (definition["normalizer"], definition["pre_tokenizer"]) in _WORDWISE_CONFIGS
        and not definition["model"].get("dropout")
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _find_word_starts(text: np.ndarray) -> np.ndarray:
    """Mark splits before a word's trailing punctuation or whitespace and after a single newline."""
    starts = np.zeros(len(text), bool)
    spaces = 3 + np.flatnonzero((text[3:-1] == ord(" ")) | (text[3:-1] == ord("\n")))
    is_ambiguous = (
        _MAY_START_WHITESPACE[text[spaces - 2]]
        | _MAY_START_WHITESPACE[text[spaces - 3]]
    )
    spaces = spaces[_IS_VISIBLE[text[spaces - 1]] & ~is_ambiguous]
    starts[spaces] = True
    line_starts = spaces[text[spaces] == ord("\n")] + 1
    starts[line_starts[_IS_VISIBLE[text[line_starts]]]] = True
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[text[1:]])
    starts[before_punctuation[_IS_LETTER[text[before_punctuation]]] + 1] = True
    return starts
