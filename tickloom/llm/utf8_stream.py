"""Incremental UTF-8 decoding of token bytes, where a token may end in the middle of a character."""

_READY, _NEEDS_1, _NEEDS_2, _NEEDS_3, _AFTER_E0, _AFTER_ED, _AFTER_F0, _AFTER_F4 = (
    range(8)
)

# The well-formed UTF-8 byte sequences of the Unicode standard, as (state, lowest byte, highest byte, next state).
_TRANSITION_RANGES = [
    (_READY, 0x00, 0x7F, _READY),
    (_READY, 0xC2, 0xDF, _NEEDS_1),
    (_READY, 0xE0, 0xE0, _AFTER_E0),
    (_READY, 0xE1, 0xEC, _NEEDS_2),
    (_READY, 0xED, 0xED, _AFTER_ED),
    (_READY, 0xEE, 0xEF, _NEEDS_2),
    (_READY, 0xF0, 0xF0, _AFTER_F0),
    (_READY, 0xF1, 0xF3, _NEEDS_3),
    (_READY, 0xF4, 0xF4, _AFTER_F4),
    (_AFTER_E0, 0xA0, 0xBF, _NEEDS_1),
    (_AFTER_ED, 0x80, 0x9F, _NEEDS_1),
    (_AFTER_F0, 0x90, 0xBF, _NEEDS_2),
    (_AFTER_F4, 0x80, 0x8F, _NEEDS_2),
    (_NEEDS_3, 0x80, 0xBF, _NEEDS_2),
    (_NEEDS_2, 0x80, 0xBF, _NEEDS_1),
    (_NEEDS_1, 0x80, 0xBF, _READY),
]
_TRANSITIONS = {
    (state, byte): target
    for state, low, high, target in _TRANSITION_RANGES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder. Each ill-formed sequence becomes one U+FFFD, regardless of chunk boundaries."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete trailing sequence.

        A byte that does not continue a character resets the state, so the final state depends only on the last three
        bytes. The state machine runs over just those, and everything before the pending bytes is decoded in one call.
        """
        data = self._unfinished + chunk
        state = _READY
        num_pending = 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _TRANSITIONS:
                state, num_pending = _READY, 0
            state = _TRANSITIONS.get((state, byte), _READY)
            num_pending = 0 if state == _READY else num_pending + 1
        pending_start = len(data) - num_pending
        self._unfinished = data[pending_start:]
        return data[:pending_start].decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the stream ends with an incomplete sequence."""
        pending, self._unfinished = self._unfinished, b""
        return "�" if pending else ""
