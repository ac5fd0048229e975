"""A byte-level BPE tokenizer compiled into two deterministic transducers that count its tokens.

The `Scanner` reads characters and emits the word boundaries defined by the tokenizer's split
pattern. The `MergeTransducer` reads the bytes of a word, and each of its transitions carries the
number of tokens that it emits.
"""

import math
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from playmart.llm.merges import merge_constraints

# Maximum number of compiled transitions cached per task, at about 400 bytes each.
MAX_TRANSITIONS = 2**18

# The letters in the contractions 's 't 'm 'd, 're 've and 'll have their own character classes.
CharKind = IntEnum(
    "Kind", "LETTER STMD RV E L DIGIT OTHER APOSTROPHE SPACE BLANK END", start=0
)
_State = IntEnum(
    "_State",
    "START LETTERS DIGITS OTHERS QUOTE WANTS_E WANTS_L SPACE BLANK SPACES BLANKS",
    start=0,
)
# Bit flags: a transition may split before the current character, the previous one, or both.
_CUT, _CUT_EARLIER = 1, 2
_LANE_SIZE = 64


def _scan_step(state: int, kind: int) -> tuple[int, int]:
    """Return the next state and the split flags for a character of the given kind."""
    whitespace_states = {CharKind.SPACE: _State.SPACE, CharKind.BLANK: _State.BLANK}
    run_state = _State.DIGITS if kind == CharKind.DIGIT else _State.OTHERS
    run_state = _State.LETTERS if kind <= CharKind.L else run_state
    new_word_state = {
        **whitespace_states,
        CharKind.APOSTROPHE: _State.QUOTE,
        CharKind.END: _State.START,
    }.get(kind, run_state)
    contractions = {
        CharKind.STMD: _State.START,
        CharKind.RV: _State.WANTS_E,
        CharKind.L: _State.WANTS_L,
    }

    if state in (_State.WANTS_E, _State.WANTS_L):
        if kind == (CharKind.E if state == _State.WANTS_E else CharKind.L):
            return _State.START, 0
        next_state, split_flags = _scan_step(_State.LETTERS, kind)
        return next_state, split_flags | _CUT_EARLIER
    if kind == CharKind.END:
        return new_word_state, _CUT
    if state >= _State.SPACE:
        if kind in whitespace_states:
            return (_State.SPACES if kind == CharKind.SPACE else _State.BLANKS), 0
        # Split off the last character of a whitespace run; a space is attached to the next word.
        run_split = _CUT_EARLIER if state in (_State.SPACES, _State.BLANKS) else 0
        return (
            (run_state, run_split)
            if state in (_State.SPACE, _State.SPACES)
            else (new_word_state, run_split | _CUT)
        )
    if state == _State.QUOTE:
        return (
            (contractions[kind], 0)
            if kind in contractions
            else _scan_step(_State.OTHERS, kind)
        )
    return (
        (run_state, 0)
        if state == run_state and kind not in whitespace_states
        else (new_word_state, _CUT)
    )


def prefix_scan(maps: np.ndarray) -> np.ndarray:
    """Compose state maps, one per row, so that row i combines rows 0 to i, in log n steps."""
    maps, stride = maps.copy(), 1
    while stride < len(maps):
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return maps


@dataclass(frozen=True)
class Scanner:
    """A table-driven pre-tokenizer.

    `kinds` maps code points to character kinds. `following` and `cuts` hold the next state and the
    split flags, indexed by kind and state.
    """

    kinds: np.ndarray
    following: np.ndarray
    cuts: np.ndarray

    @classmethod
    def compile(cls, letters: str, digits: str, whitespace: str) -> "Scanner":
        """Build the lookup tables from a tokenizer's letter, digit and whitespace characters."""
        chars_by_kind = {
            CharKind.LETTER: letters,
            CharKind.DIGIT: digits,
            CharKind.BLANK: whitespace,
            CharKind.SPACE: " ",
            CharKind.APOSTROPHE: "'",
            CharKind.STMD: "stmd",
            CharKind.RV: "rv",
            CharKind.E: "e",
            CharKind.L: "l",
        }
        kinds = np.full(0x110000, CharKind.OTHER, np.uint8)
        for kind, characters in chars_by_kind.items():
            kinds[list(map(ord, characters))] = kind
        transitions = np.array(
            [[_scan_step(state, kind) for state in _State] for kind in CharKind],
            np.uint8,
        )
        return cls(kinds, transitions[..., 0].copy(), transitions[..., 1].copy())

    def word_starts(self, kinds: np.ndarray) -> np.ndarray:
        """Return the word start positions in a sequence of character kinds.

        The input is split into lanes that advance in lockstep, first from every state to get each
        lane's state map. A prefix scan of the maps then gives each lane's actual start state.
        """
        padded = np.pad(
            kinds, (0, -len(kinds) % _LANE_SIZE), constant_values=CharKind.END
        )
        rows = np.ascontiguousarray(padded.reshape(-1, _LANE_SIZE).T) * np.uint8(
            len(_State)
        )
        maps = np.arange(len(_State), dtype=np.uint8)[:, None]
        for row in rows:
            maps = self.following.take(row + maps)
        states = np.append(
            np.uint8(_State.START), prefix_scan(maps.T)[:-1, _State.START]
        )
        emitted = np.empty_like(rows)
        for step, row in enumerate(rows):
            emitted[step], states = self.cuts.take(row + states), self.following.take(
                row + states
            )
        split_flags = emitted.T.ravel()[: len(kinds)]
        is_start = (split_flags & _CUT) > 0
        is_start[:-1] |= (split_flags[1:] & _CUT_EARLIER) > 0
        return np.flatnonzero(is_start)

    def resets(self, kinds: np.ndarray) -> np.ndarray:
        """Return the positions that act as a text boundary regardless of the scanner's state."""
        next_states = self.following
        matches_end = self.cuts[:, next_states] == self.cuts[CharKind.END, next_states]
        matches_start = (
            self.following[:, next_states]
            == self.following[:, _State.START, None, None]
        )
        is_reset = (matches_end & matches_start).all(axis=2)
        return np.flatnonzero(is_reset[kinds[1:], kinds[:-1]]) + 1


class MergeTransducer:
    """Counts the tokens in a word after applying the BPE merges in `ranks`.

    A state is the longest suffix of the input that is a proper prefix of a token. For each position
    in that suffix, it also holds the last token of the input up to there and the number of tokens
    not yet emitted. A transition emits the minimum of those counts, which later input cannot lower.

    The state space is finite but too large to enumerate, so transitions are compiled lazily and
    cached. The cache is cleared when it would exceed `max_transitions`.
    """

    def __init__(
        self,
        ranks: dict[tuple[bytes, bytes], int],
        max_transitions: int = MAX_TRANSITIONS,
    ):
        tokens = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in ranks
        ]
        self._constraints = merge_constraints(
            tokens, lambda *pair: ranks.get(pair, math.inf)
        )
        self._unfinished = {
            token[:size] for token in tokens for size in range(len(token))
        }
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        self._transitions: dict[int, tuple[int, int]] = {}
        self._states = [(b"", (), (0,))]
        self._numbers = {self._states[0]: 0}

    def count(self, word: bytes) -> int:
        """Count the tokens emitted by the word's transitions or pending in its final state."""
        get_cached = self._transitions.get
        state_id = 0
        token_count = 0
        for byte in word:
            if not (transition := get_cached(state_id << 8 | byte)):
                transition = self._compile(state_id, byte)
                get_cached = self._transitions.get
            state_id, emitted = transition
            token_count += emitted
        return token_count + self._states[state_id][2][-1]

    def _compile(self, state_id: int, byte: int) -> tuple[int, int]:
        source_state = suffix, last_tokens, counts = self._states[state_id]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state_id = self._number(source_state)
        suffix += byte.to_bytes()
        for start in range(len(suffix)):
            if constraint := self._constraints.get(suffix[start:]):
                last_token, lookback, low, high = constraint
                if not lookback or low <= last_tokens[-lookback] <= high:
                    break
        consumed = 0
        while suffix[consumed:] not in self._unfinished:
            consumed += 1
        counts = (*counts, counts[start] + 1)[consumed:]
        if emitted := min(counts):
            counts = tuple(count - emitted for count in counts)
        target_id = self._number(
            (suffix[consumed:], (*last_tokens, last_token)[consumed:], counts)
        )
        transition = self._transitions[state_id << 8 | byte] = target_id, emitted
        return transition

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id
