"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the BPE output if and only if each adjacent pair, re-encoded on its own, yields that same pair
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A nondeterministic automaton can
therefore guess token boundaries and validate each token against the previous one. This implementation tracks all
hypotheses at once and emits a token as soon as they agree on it, after a lookahead bounded by the vocabulary. Each set
of hypotheses is a state of a deterministic automaton, built lazily when the input first reaches it.
"""

import struct
from collections.abc import Mapping, Sequence
from itertools import pairwise

# A candidate tokenization of the pending bytes: complete token ids, followed by a prefix of the next token.
Hypothesis = tuple[tuple[int, ...], bytes]

_INITIAL_HYPOTHESES: tuple[Hypothesis, ...] = (((), b""),)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class MergeTransducer:
    """BPE encoder. ``ranks`` maps each token's bytes to its rank, which is both its id and its merge priority.

    At ``max_transitions`` the cached automaton is cleared and rebuilt, which bounds memory without changing the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 400_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:length]: token[:length]
            for token in ranks
            for length in range(1, len(token))
        }
        self._verdicts: dict[tuple[int, ...], bool] = {}
        self._max_transitions = max_transitions
        # A state id is 256 times the state's index, so that state + byte is the transition table key.
        self._guesses: list[tuple[Hypothesis, ...]] = []
        self._states: dict[tuple[Hypothesis, ...], int] = {}
        self._final_output: list[bytes] = []
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._state(_INITIAL_HYPOTHESES)

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as packed ids. A piece that is in the vocabulary maps directly to its token."""
        if piece in self._ranks:
            return pack_ids([self._ranks[piece]])
        state, emitted = self.feed(0, piece)
        return emitted + self.finish(state)

    def feed(self, state: int, data: bytes) -> tuple[int, bytes]:
        """Consume ``data`` from ``state`` (initially 0). Return the new state and the packed ids that are now final."""
        get_transition = self._transitions.get
        emitted = []
        for byte in data:
            state, ids = get_transition(state + byte) or self._determinise(state, byte)
            emitted.append(ids)
        return state, b"".join(emitted)

    def finish(self, state: int) -> bytes:
        """Return the packed ids of the pending bytes at the end of the input."""
        return self._final_output[state >> 8]

    def _determinise(self, state: int, byte: int) -> tuple[int, bytes]:
        hypotheses = self._guesses[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            for cache in (
                self._guesses,
                self._states,
                self._final_output,
                self._transitions,
                self._verdicts,
            ):
                cache.clear()
            self._state(_INITIAL_HYPOTHESES)
            state = self._state(hypotheses)

        hypotheses = self._advance(hypotheses, bytes([byte]))
        min_tokens = min(hypotheses)[0]
        max_tokens = max(hypotheses)[0]
        common_length = next(
            (i for i, token in enumerate(min_tokens) if token != max_tokens[i]),
            len(min_tokens),
        )
        next_state = self._state(
            tuple([(tokens[common_length:], prefix) for tokens, prefix in hypotheses])
        )
        transition = self._transitions[state + byte] = (
            next_state,
            pack_ids(min_tokens[:common_length]),
        )
        return transition

    def _advance(
        self, hypotheses: Sequence[Hypothesis], byte: bytes
    ) -> list[Hypothesis]:
        """Return the hypotheses still valid after ``byte``. Exactly one ends on a token boundary, and it comes last."""
        incomplete, complete = [], []
        for tokens, prefix in hypotheses:
            prefix += byte
            if prefix in self._beginnings:
                incomplete.append((tokens, self._beginnings[prefix]))
            rank = self._ranks.get(prefix)
            if (
                rank is not None
                and not complete
                and self._may_follow((*tokens[-1:], rank))
            ):
                complete.append(((*tokens, rank), b""))
        return incomplete + complete

    def _state(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state = self._states.get(hypotheses)
        if state is None:
            state = self._states[hypotheses] = len(self._guesses) << 8
            self._guesses.append(hypotheses)
            self._final_output.append(pack_ids(hypotheses[-1][0]))
        return state

    def _may_follow(self, ids: tuple[int, ...]) -> bool:
        if ids not in self._verdicts:
            self._verdicts[ids] = self._survives_merging(ids)
        return self._verdicts[ids]

    def _survives_merging(self, ids: tuple[int, ...]) -> bool:
        """Check that BPE (lowest rank first, then leftmost) reproduces one or two tokens from their bytes."""
        tokens = [self._tokens[rank] for rank in ids]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens
