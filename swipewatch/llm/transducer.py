"""State machines for streaming byte-level BPE: encoding bytes to tokens and decoding bytes to text."""

from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

Tokens = tuple[int, ...]

_NO_MERGE = 1 << 62


class MergeTransducer:
    """A lazily built deterministic transducer from the bytes of a pre-token to its BPE tokens.

    Merges never cross a final token boundary, so the tokens before a boundary depend only on the bytes before it. A
    non-deterministic machine would therefore guess where the current token starts: at any offset where the remaining
    bytes form a proper prefix of a token. The deterministic version tracks all of these candidates, emits the tokens
    in their common prefix, and buffers the remaining bytes. That buffer is the state, and its size is bounded by the
    vocabulary regardless of input length.

    The full transition table would not fit in memory, so transitions are compiled on first use and cached. The cache
    is cleared when it reaches ``max_transitions`` entries.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 340_000):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._max_transitions = max_transitions
        self._transitions: dict[bytes, tuple[Tokens, bytes]] = {}
        self._merged: dict[bytes, Tokens] = {}
        # Intern outputs and target states, since many transitions share them.
        self._shared: dict[Tokens | bytes, Tokens | bytes] = {}
        self._single_bytes = [bytes([byte]) for byte in range(256)]

    def feed(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume ``data`` and return the finalised tokens and the next state. The initial state is empty."""
        tokens = []
        transitions = self._transitions
        single_bytes = self._single_bytes
        for byte in data:
            buffer = state + single_bytes[byte]
            emitted, state = transitions.get(buffer) or self._compile(buffer)
            tokens += emitted
        return tokens, state

    def finish(self, state: bytes) -> Tokens:
        """Return the tokens for the bytes still buffered at the end of the input."""
        tokens = self._merged.get(state)
        if tokens is None:
            tokens = self._merged[state] = self._merge(state)
        return tokens

    def encode(self, pre_token: bytes) -> list[int]:
        """Encode a complete pre-token. An exact vocabulary match bypasses the merges and becomes a single token."""
        if pre_token in self._ranks:
            return [self._ranks[pre_token]]
        tokens, state = self.feed(b"", pre_token)
        tokens += self.finish(state)
        return tokens

    def _compile(self, buffer: bytes) -> tuple[Tokens, bytes]:
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._merged.clear()
            self._shared.clear()
        candidates = [
            buffer[:start]
            for start in range(len(buffer) + 1)
            if buffer[start:] in self._unfinished
        ]
        emitted = (
            commonprefix([*map(self.finish, candidates[:-1]), self._merge(buffer)])
            if candidates[0]
            else ()
        )
        next_state = buffer[sum(map(self._lengths.get, emitted)) :]
        self._transitions[buffer] = tuple(
            self._shared.setdefault(part, part) for part in (emitted, next_state)
        )
        return self._transitions[buffer]

    def _merge(self, data: bytes) -> Tokens:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair is in the vocabulary."""
        get_rank = self._ranks.get
        parts = [self._single_bytes[byte] for byte in data]
        ranks = [get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=_NO_MERGE)) != _NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], _NO_MERGE)
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], _NO_MERGE)
        return tuple(map(get_rank, parts))


# Well-formed UTF-8 (RFC 3629): the valid continuation byte ranges for each range of lead bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: expected for leads, expected in _UTF8_SEQUENCES.items() for lead in leads
}


class IncrementalUtf8Decoder:
    """Decodes UTF-8 incrementally, handling tokens that end in the middle of a character.

    The state is the continuation byte ranges still expected for the incomplete character. Invalid bytes are replaced
    with U+FFFD, with the same result however the input is chunked.
    """

    def __init__(self) -> None:
        self._open_character = b""

    def feed(self, data: bytes) -> str:
        """Decode all complete characters and buffer any incomplete trailing sequence."""
        data = self._open_character + data
        expected, num_pending = (), 0
        # An incomplete character has at most three bytes, so earlier bytes cannot affect the state.
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                num_pending = num_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                num_pending = 1
        decode_end = len(data) - (num_pending if expected else 0)
        self._open_character = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream, treating an incomplete character as invalid."""
        pending, self._open_character = self._open_character, b""
        return pending.decode(errors="replace")
