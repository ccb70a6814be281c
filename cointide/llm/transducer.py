"""A SentencePiece model compiled into weighted finite-state transducers over the tropical semiring.

A text's tokens are the output of the shortest path through ``text o normaliser o lexicon o grammar``:

* The normaliser is deterministic and unweighted, so composing it with a text yields a single string.
* The lexicon is a trie that reads a piece's characters and emits its id. An out-of-vocabulary character has a fallback
  arc, which emits the ids of its bytes.
* A unigram model weights pieces by their negative log-probability and needs no grammar. A BPE model's scores are merge
  ranks, and minimising their sum does not reproduce BPE. However, a sequence is a valid BPE tokenization if and only if
  every adjacent pair is (Berglund et al., 2024). The grammar therefore tracks the previous piece, and gives the next
  one weight 0 if the pair is valid and infinity otherwise. These arcs are compiled lazily.
"""

import math
import re
from array import array
from heapq import heappop, heappush
from itertools import groupby, pairwise

from cointide.llm.batches import BoundedCache
from cointide.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

FALLBACK_PENALTY = 10.0
LONG_WORD_LENGTH = 1000
SPACED_WORD_PATTERN = re.compile(" *+[^ ]+| +")


class Normaliser:
    """Applies the model's character map by longest match at each position, then its whitespace rules."""

    def __init__(self, model: PieceModel):
        self.model = model
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self.states = array("I", model.character_map[4 : 4 + trie_size])
        self.outputs = model.character_map[4 + trie_size :]
        self.rewritten = BoundedCache(self._rewrite)

    def apply(self, text: str) -> str:
        if not text:
            return text
        if self.states:
            text = "".join(
                map(self.rewritten.__getitem__, SPACED_WORD_PATTERN.findall(text))
            )
        if self.model.squeezes_spaces:
            text = re.sub("  +", " ", text).lstrip(" ")
        text = " " * self.model.adds_leading_space + text.replace(SPACE_MARK, " ")
        return text.rstrip(" ") if self.model.squeezes_spaces else text

    def _rewrite(self, word: str) -> str:
        source = word.encode()
        normalised = bytearray()
        pos = 0
        while pos < len(source):
            replacement, pos = self._longest_match(source, pos)
            normalised += replacement
        return normalised.decode()

    def _longest_match(self, source: bytes, start: int) -> tuple[bytes, int]:
        """Find the longest match in the character map, a double-array trie over bytes. Copy one byte if none exists."""
        match = (source[start : start + 1], start + 1)
        state = self._arcs_of(0)
        for pos in range(start, len(source)):
            arc = state ^ source[pos]
            if not source[pos] or self.states[arc] & 0x800000FF != source[pos]:
                break
            state = self._arcs_of(arc)
            if self.states[arc] & 0x100:
                offset = self.states[state] & 0x7FFFFFFF
                match = self.outputs[offset : self.outputs.index(0, offset)], pos + 1
        return match

    def _arcs_of(self, unit_index: int) -> int:
        packed = self.states[unit_index]
        return unit_index ^ (packed >> 10 << (8 if packed & 0x200 else 0))


class PieceTransducer:
    """Encodes text as packed 32-bit token ids, and decodes by inverting the lexicon."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.normaliser = Normaliser(model)
        indexed_pieces = list(enumerate(model.pieces))
        self.scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self.unknown = next(
            _pack_token_id(token)
            for token, piece in indexed_pieces
            if piece.kind == UNKNOWN
        )
        self.byte_ids = {
            int(piece.text[1:-1], 16): _pack_token_id(token)
            for token, piece in indexed_pieces
            if piece.kind == BYTE
        }
        self.reserved = {
            piece.text: _pack_token_id(token)
            for token, piece in indexed_pieces
            if piece.kind == USER_DEFINED
        }
        self.reserved_pattern = "|".join(
            map(re.escape, sorted(self.reserved, key=len, reverse=True))
        )
        self.surfaces = [
            self._surface(piece.text, piece.kind) for piece in model.pieces
        ]

        # Lexicon states are keyed by the prefix read so far; final states hold (output, weight, piece).
        self.lexicon = {
            text[:end]: () for text in self.scores for end in range(1, len(text))
        }
        for token, piece in indexed_pieces:
            if piece.kind == NORMAL and (
                model.kind != BPE
                or self._merge_history(piece.text)[-1][1] == piece.text
            ):
                self.lexicon[piece.text] = (
                    _pack_token_id(token),
                    0.0 if model.kind == BPE else -piece.score,
                    piece.text,
                )
        self.fallback_weight = (
            0.0
            if model.kind == BPE
            else FALLBACK_PENALTY - min(self.scores.values(), default=0.0)
        )
        self.histories = BoundedCache(self._merge_history)
        self.grammar = BoundedCache(self._may_follow) if model.kind == BPE else None
        self.joints = {pair for text in self.scores for pair in pairwise(text)}
        self.paths = BoundedCache(self._word_path)

    def encode(self, text: str) -> bytes:
        """Encode text word by word. No piece spans words, so every path passes through each word boundary."""
        text = self.normaliser.apply(text)
        parts = (
            re.split(f"({self.reserved_pattern})", text) if self.reserved else [text]
        )
        tokens = b"".join(
            (
                self.reserved[part]
                if i % 2
                else b"".join(
                    map(self.paths.__getitem__, SPACED_WORD_PATTERN.findall(part))
                )
            )
            for i, part in enumerate(parts)
        )
        return tokens if self.model.byte_fallback else self._fuse_unknowns(tokens)

    def decode(self, tokens: list[int]) -> str:
        """Decode token ids to text. Control tokens emit nothing, and each invalid UTF-8 byte becomes U+FFFD."""
        surfaces = list(map(self.surfaces.__getitem__, tokens))
        if self.model.adds_leading_space or self.model.squeezes_spaces:
            for pos, token in enumerate(tokens):
                if (kind := self.model.pieces[token].kind) in (NORMAL, USER_DEFINED):
                    surfaces[pos] = surfaces[pos].removeprefix(b" ")
                if surfaces[pos] or (
                    kind != CONTROL and not self.model.squeezes_spaces
                ):
                    break
        runs = (
            (run for _, run in groupby(surfaces, bool))
            if b"" in surfaces
            else [surfaces]
        )
        return "".join(_decode_utf8(b"".join(run)) for run in runs)

    def shortest_path(self, word: str) -> bytes:
        """Return the output of the shortest path through ``word`` composed with the lexicon and the grammar.

        Dijkstra's algorithm expands states lazily, breaking ties in favour of the furthest position. A state is
        identified by its character offset: BPE gives each prefix a unique last piece, so only one grammar state is
        reachable there.
        """
        lexicon = self.lexicon
        grammar = self.grammar
        n = len(word)
        pieces = [None] * (n + 1)
        outputs = [b""] * (n + 1)
        frontier = []
        distance, state = 0.0, 0
        while state < n:
            output, weight, piece = lexicon.get(word[state]) or self._fallback(
                word[state]
            )
            heappush(frontier, (distance + weight, n - state - 1, state, piece, output))
            for end in range(state + 2, n + 1):
                if arc := lexicon.get(word[state:end]):
                    heappush(
                        frontier, (distance + arc[1], n - end, state, arc[2], arc[0])
                    )
                elif arc is None:
                    break
            while True:
                distance, n_remaining, source, piece, output = heappop(frontier)
                state = n - n_remaining
                if not pieces[state] and (
                    grammar is None or not source or grammar[pieces[source], piece]
                ):
                    break
            pieces[state], outputs[state] = piece, output
        path = []
        while state:
            path.append(outputs[state])
            state -= len(pieces[state])
        return b"".join(reversed(path))

    def _word_path(self, word: str) -> bytes:
        """Encode a word. To keep the search small, split long words at character bigrams that occur in no piece."""
        if len(word) <= LONG_WORD_LENGTH:
            return self.shortest_path(word)
        split_points = [
            pos for pos, pair in enumerate(pairwise(word), 1) if pair not in self.joints
        ]
        return b"".join(
            self.shortest_path(word[start:stop])
            for start, stop in pairwise([0, *split_points, len(word)])
        )

    def _fallback(self, character: str) -> tuple[bytes, float, str]:
        if not self.model.byte_fallback:
            return self.unknown, self.fallback_weight, character
        return (
            b"".join(map(self.byte_ids.__getitem__, character.encode())),
            self.fallback_weight,
            character,
        )

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Check that merging in rank order produces both pieces without any merge across their boundary."""
        left, right = (iter(self.histories[piece]) for piece in pair)
        (left_score, _, last), (right_score, first, _) = next(left), next(right)
        while not left_score < self.scores.get(last + first, -math.inf) >= right_score:
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, last = next(left)
            else:
                right_score, first, _ = next(right)
        return False

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the score of each BPE merge within a piece, with the first and last symbols before that merge.

        The highest-scoring merge is applied first, leftmost on ties. The final entry has score ``-inf`` and holds the
        first and last symbols that remain.
        """
        symbols, history = list(piece), []
        while True:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            history.append(
                (best_score := max(scores, default=-math.inf), symbols[0], symbols[-1])
            )
            if best_score == -math.inf:
                return history
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _fuse_unknowns(self, packed: bytes) -> bytes:
        tokens = array("i", packed)
        unknown_id = array("i", self.unknown)[0]
        return array(
            "i",
            (
                t
                for t, prev in zip(tokens, [None, *tokens])
                if not t == prev == unknown_id
            ),
        ).tobytes()

    def _surface(self, text: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(text[1:-1], 16)])
        return {UNKNOWN: self.model.unknown_surface, CONTROL: b""}.get(
            kind, text.encode()
        )


def _pack_token_id(token: int) -> bytes:
    return array("i", [token]).tobytes()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            content.decode(errors="surrogateescape"),
        )
