"""Compute exact token counts with a compiled tokenizer, without materializing tokens.

Texts are split into fixed-size chunks, regardless of word or character boundaries. All chunks of a
batch run through the transducer in parallel, each from every possible entry state. This produces a
map per chunk from entry state to exit state and token count. Composing these maps is associative,
so a prefix scan computes the cumulative token count before every chunk in a logarithmic number of
steps, and one very long text is counted as fast as many short ones.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebook.llm.tasks import id_type, text_slices, select_texts
from farebook.llm.transducer import (
    FILLER,
    MARKER_CONTEXT_BYTES,
    SPECIAL,
    START,
    WORD_END,
    CountingTransducer,
    MergeRules,
    WordBoundaryMarker,
)

CHUNK_BYTES = 256
WINDOW_CHUNKS = 4_096
MAX_CACHED_STATES = 300_000

# A chunk index and a state are packed into one integer, with the state in these low bits.
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs``, in a single scan.

    ``tokenizer`` is the JSON definition of a byte-level BPE tokenizer; other kinds raise
    ``ValueError``. Counts match the ``tokenizers`` library without added special tokens, and a
    special token string within a text counts as one token. Null texts are treated as empty. Null
    and duplicate ids pass through, other columns are ignored, and empty input returns an empty
    result.
    """
    _require_byte_level(json.loads(tokenizer))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _get_counter(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in text_slices(
                batch["text"], 8 * CHUNK_BYTES * WINDOW_CHUNKS
            ):
                texts = batch["text"][row_slice].cast(pa.large_binary())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_bytes": pc.binary_length(texts),
                        "n_tokens": counter.count(texts.to_pylist()),
                    }
                )

    return select_texts(docs).mapInArrow(
        count_batches, f"doc_id {id_type(docs)}, n_bytes long, n_tokens long"
    )


class StateMaps(NamedTuple):
    """State transition maps for consecutive chunks, with one row per chunk and entry state.

    ``onward`` is the index of the next chunk's row that matches a row's exit state. Rows after the
    last chunk are self-loops that emit no tokens. Row 0 is the entry into the first chunk.
    """

    states: np.ndarray
    onward: np.ndarray
    emitted: np.ndarray

    def scan(self, num_chunks: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and cumulative token count before each chunk and after the last.

        Uses pointer jumping: every step composes each map with its successor, doubling both the
        number of chunks a map spans and the number of known prefixes.
        """
        rows = np.zeros(1, np.int64)
        prefix_counts = np.zeros(1, np.int64)
        successors, emitted = self.onward, self.emitted
        while len(rows) <= num_chunks:
            prefix_counts = np.concatenate(
                [prefix_counts, prefix_counts + emitted[rows]]
            )
            rows = np.concatenate([rows, successors[rows]])
            successors, emitted = successors[successors], emitted + emitted[successors]
        return self.states[rows[: num_chunks + 1]], prefix_counts[: num_chunks + 1]


class TokenCounter:
    """Per-worker compiled tokenizer that processes texts one window of chunks at a time."""

    def __init__(
        self,
        definition: str,
        chunk_bytes: int = CHUNK_BYTES,
        window_chunks: int = WINDOW_CHUNKS,
        remembered_states: int = MAX_CACHED_STATES,
    ):
        config = json.loads(definition)
        specials = sorted(
            (token["content"].encode() for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            b"|".join(map(re.escape, reversed(specials))) or b"(?!)"
        )
        self._marker = WordBoundaryMarker()
        self._machine = CountingTransducer(MergeRules(config["model"]["merges"]))
        self._chunk_bytes = chunk_bytes
        self._window_bytes = chunk_bytes * window_chunks
        self._remembered_states = remembered_states

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        padded = [self._fill(text) for text in texts]
        stream = b"".join(padded)
        state = START
        prefix_counts = [np.zeros(1, np.int64)]
        for start in range(0, len(stream), self._window_bytes):
            if len(self._machine) > self._remembered_states:
                state = self._machine.restart(state)
            lookback = min(start, MARKER_CONTEXT_BYTES)
            context = stream[
                start - lookback : start + self._window_bytes + MARKER_CONTEXT_BYTES
            ]
            symbols = self._marker.mark(context)[
                lookback : lookback + self._window_bytes
            ]
            chunks = symbols.reshape(-1, self._chunk_bytes)
            states, emitted = self._state_maps(chunks, state).scan(len(chunks))
            state = int(states[-1])
            prefix_counts.append(prefix_counts[-1][-1] + emitted[1:])
        text_boundaries = np.cumsum([0, *map(len, padded)]) // self._chunk_bytes
        return np.diff(np.concatenate(prefix_counts)[text_boundaries])

    def _fill(self, text: bytes) -> bytes:
        """Mask special tokens and pad to whole chunks, with at least one filler as a separator."""
        text = self._specials.sub(bytes([SPECIAL]), text)
        return text + bytes([FILLER]) * (
            self._chunk_bytes - len(text) % self._chunk_bytes
        )

    def _state_maps(self, chunks: np.ndarray, initial_state: int) -> StateMaps:
        """Run each chunk from its predicted entry states and from any newly discovered ones."""
        entries = exits = emitted = np.empty(0, np.int64)
        pending = np.append(self._likely_entries(chunks), initial_state)
        while len(pending):
            new_exits = pending.copy()
            counts = np.zeros_like(pending)
            in_range = (pending >> _STATE_BITS) < len(chunks)
            chunk_ids = pending[in_range] >> _STATE_BITS
            states, counts[in_range] = self._run(
                pending[in_range] & _STATE_MASK, chunks[chunk_ids]
            )
            new_exits[in_range] = ((chunk_ids + 1) << _STATE_BITS) | states
            entries = np.append(entries, pending)
            exits = np.append(exits, new_exits)
            emitted = np.append(emitted, counts)
            pending = np.setdiff1d(new_exits, entries)
        order = np.argsort(entries)
        successors = np.searchsorted(entries[order], exits[order])
        return StateMaps(entries[order] & _STATE_MASK, successors, emitted[order])

    def _likely_entries(self, chunks: np.ndarray) -> np.ndarray:
        """Predict each chunk's entry states using only the bytes of the preceding chunk.

        A word end resets the transducer, so only the bytes after the last one matter. In a chunk
        that lies within a single word, a token may start at any byte.
        """
        is_word_end = chunks >= WORD_END
        no_word_end = ~is_word_end.any(axis=1)
        last_word_start = self._chunk_bytes - is_word_end[:, ::-1].argmax(axis=1)
        packed_states = np.empty(0, np.int64)
        for pos in range(self._chunk_bytes + 1):
            starting_chunks = np.flatnonzero(no_word_end | (last_word_start == pos))
            packed_states = np.union1d(
                packed_states, (starting_chunks << _STATE_BITS) | START
            )
            if len(packed_states) and pos < self._chunk_bytes:
                chunk_ids = packed_states >> _STATE_BITS
                states, _ = self._machine.step(
                    packed_states & _STATE_MASK, chunks[chunk_ids, pos]
                )
                packed_states = (chunk_ids << _STATE_BITS) | states
        return packed_states + (1 << _STATE_BITS)

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            states, emitted = self._machine.step(states, symbols)
            token_counts += emitted
        return states, token_counts


@lru_cache(maxsize=1)
def _get_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _require_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
