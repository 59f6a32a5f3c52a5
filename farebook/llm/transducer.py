"""A byte-level BPE tokenizer compiled into two deterministic transducers.

``WordBoundaryMarker`` copies bytes and flags those that end a word. ``CountingTransducer`` consumes
the marked bytes, and each transition emits the number of tokens that it confirms.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A nondeterministic automaton
that guesses token boundaries and checks each pair therefore has one accepting path. The counting
transducer is its weighted subset construction (Mohri, "Finite-State Transducers in Language and
Speech Processing", 1997).
"""

from array import array
from collections import defaultdict
from math import inf

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Sentinel bytes for padding between texts and for special tokens. Neither occurs in UTF-8.
FILLER, SPECIAL = 0xFE, 0xFF
WORD_END = 0x100
START = 0

# Maximum context needed on either side of a byte to determine whether it ends a word.
MARKER_CONTEXT_BYTES = 32

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK, _BREAK = range(6)
# Suffixes that the byte-level split pattern keeps attached to an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Each state's transitions are stored in pages, which are allocated on first use.
_PAGE_BITS = 4
_PAGE = 1 << _PAGE_BITS
_PAGES = 2 * WORD_END // _PAGE

# (last complete token, bytes read since that token, number of tokens not yet emitted)
Hypothesis = tuple[bytes, bytes, int]


class WordBoundaryMarker:
    """The byte-level split pattern, implemented as a transducer with a small context window."""

    def __init__(self):
        self._splitter = ByteLevel(add_prefix_space=False)
        self._classes = np.zeros(0x110000, np.uint8)
        self._byte_classes = np.zeros(256, np.uint8)
        self._byte_classes[:128] = self._classes_of(np.arange(128))
        self._byte_classes[[FILLER, SPECIAL]] = _BREAK

    def mark(self, text: bytes) -> np.ndarray:
        """Convert ``text`` to symbols, setting ``WORD_END`` on the last byte of each word."""
        data = np.frombuffer(text + bytes([FILLER]) * 4, np.uint8)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        lead_bytes = data[char_offsets]
        classes = self._byte_classes.take(lead_bytes)
        multibyte = np.flatnonzero(classes == _UNSEEN)
        classes[multibyte] = self._classes_of(
            _decode_code_points(data, char_offsets[multibyte])
        )

        visible = classes < _BLANK
        starts = classes == _BREAK
        starts[0] = True
        starts[1:] |= (classes[1:] != classes[:-1]) & ~(
            visible[1:] & (lead_bytes[:-1] == ord(" "))
        )
        starts[:-1] |= (classes[:-1] == _BLANK) & visible[1:]
        apostrophes = np.flatnonzero(starts & (lead_bytes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[lead_bytes[matches + offset] == letter]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True

        symbols = data.astype(np.uint16)
        symbols[char_offsets[np.flatnonzero(starts)] - 1] |= WORD_END
        return symbols[: len(text)]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the library's pattern, to match its Unicode version."""
        probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER, "\t": _BLANK}
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNSEEN]
        ).tolist():
            self._classes[code_point] = next(
                char_class
                for probe, char_class in probes.items()
                if len(self._splitter.pre_tokenize_str(probe + chr(code_point))) == 1
            )
        return self._classes[code_points]


class MergeRules:
    """Token adjacency rules derived from the ranked merges of a byte-level vocabulary."""

    def __init__(self, merges: list):
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        self._origins = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        extensions = defaultdict(dict)
        byte_decoder = _byte_level_alphabet()
        for rank, merge in enumerate(merges):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (
                part.translate(byte_decoder).encode("latin-1") for part in parts
            )
            token = left + right
            is_valid = left in self._origins and self.completes(left, right)
            if token in self._origins or not is_valid:
                raise ValueError(
                    f"merge {rank} is not the one way in which {token!r} comes about"
                )
            self._ranks[left, right] = rank
            self._origins[token] = (rank, left, right)
            for length in range(len(left), len(token)):
                extensions[token[:length]].setdefault(left, rank + 1)
        self._growth = {
            prefix: tuple(limits.items()) for prefix, limits in extensions.items()
        }

    def completes(self, previous: bytes, prefix: bytes) -> bool:
        """Return whether ``prefix`` is a complete token that can follow ``previous``."""
        return prefix in self._origins and self._stay_apart(previous, prefix, inf)

    def may_grow(self, previous: bytes, prefix: bytes) -> bool:
        """Return False if no longer token starting with ``prefix`` can follow ``previous``."""
        for left_part, rank_limit in self._growth.get(prefix, ()):
            if self._stay_apart(previous, left_part, rank_limit):
                return True
        return False

    def _stay_apart(self, left: bytes, right: bytes, rank_limit: float) -> bool:
        """Check that no merge below ``rank_limit`` crosses the boundary as both tokens are built.

        Their merges are undone in reverse order. Ties go to the leftmost merge.
        """
        while left and right:
            if self._ranks.get((left, right), inf) < rank_limit:
                return False
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left = left_end
                rank_limit = min(rank_limit, left_rank)
            else:
                right, rank_limit = right_start, right_rank + 1
        return True


class CountingTransducer:
    """A transition table over marked bytes, where each state is a set of active hypotheses.

    Transitions are compiled lazily because the full table would be far too large.
    """

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._clear()

    def __len__(self) -> int:
        return len(self._guesses)

    def restart(self, state: int) -> int:
        """Clear all compiled states and transitions, and return the new ID of ``state``."""
        hypotheses = self._guesses[state]
        self._clear()
        return self._number(hypotheses)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        cells = self._cells(states, symbols)
        targets = np.asarray(self._targets).take(cells)
        if len(misses := np.flatnonzero(targets < 0)):
            for state, symbol in set(
                zip(states[misses].tolist(), symbols[misses].tolist())
            ):
                self._store(state, symbol, *self._transition(state, symbol))
            cells[misses] = self._cells(states[misses], symbols[misses])
            targets[misses] = np.asarray(self._targets).take(cells[misses])
        return targets, np.asarray(self._emitted).take(cells)

    def _transition(self, state: int, symbol: int) -> tuple[int, int]:
        if symbol % WORD_END == FILLER:
            return START, 0
        byte = bytes([symbol % WORD_END])
        extended = [
            (prev, prefix + byte, count) for prev, prefix, count in self._guesses[state]
        ]
        hypotheses = [
            (prefix, b"", count + 1)
            for prev, prefix, count in extended
            if self._rules.completes(prev, prefix)
        ]
        if symbol & WORD_END:
            return START, hypotheses[0][2]
        hypotheses += [hyp for hyp in extended if self._rules.may_grow(hyp[0], hyp[1])]
        emitted = min(count for _, _, count in hypotheses)
        active = tuple(
            (prev, prefix, count - emitted) for prev, prefix, count in hypotheses
        )
        return self._number(active), emitted

    def _clear(self) -> None:
        self._guesses: list[tuple[Hypothesis, ...]] = []
        self._numbers: dict[tuple[Hypothesis, ...], int] = {}
        self._pages = array("i")
        self._targets, self._emitted = array("i", [-1] * _PAGE), array("H", [0] * _PAGE)
        self._number(((b"", b"", 0),))

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._guesses))
        if state_id == len(self._guesses):
            self._guesses.append(hypotheses)
            self._pages.frombytes(bytes(self._pages.itemsize * _PAGES))
        return state_id

    def _cells(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        page_offsets = np.asarray(self._pages).take(
            states * _PAGES + (symbols >> _PAGE_BITS)
        )
        return page_offsets + (symbols & (_PAGE - 1))

    def _store(self, state: int, symbol: int, target: int, emitted: int) -> None:
        page = state * _PAGES + symbol // _PAGE
        if not self._pages[page]:
            self._pages[page] = len(self._targets)
            self._targets.extend(self._targets[:_PAGE])
            self._emitted.extend(self._emitted[:_PAGE])
        cell = self._pages[page] + symbol % _PAGE
        self._targets[cell], self._emitted[cell] = target, emitted


def _byte_level_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder characters (U+0100 onward) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(unprintable, 0x100))


def _decode_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the multibyte UTF-8 characters at ``offsets``. Truncated sequences become U+FFFD."""
    lead_bytes = data[offsets].astype(np.int32)
    continuation_counts = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x3F >> continuation_counts)
    for i in (1, 2, 3):
        extended = (code_points << 6) | (data[offsets + i] & 0x3F)
        code_points = np.where(i <= continuation_counts, extended, code_points)
    return np.where(data[offsets + continuation_counts] == FILLER, 0xFFFD, code_points)
