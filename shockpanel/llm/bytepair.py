"""Byte-level byte-pair encoding and decoding.

The merge ranks are compiled, lazily, into a deterministic transducer that
reads a piece of text byte by byte. A prefix of a piece has one encoding, and
its last token fits the token before it; so the encoding of a longer prefix
follows from those of the prefixes where a token may still begin. A state
holds just these open encodings. Tokens that all of them share are emitted at
once, after a lookahead of at most the longest token. States and transitions
are made when first met and reused from then on, so every piece takes time
linear in its length, however long it is.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is split before merging: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
# What an encoder remembers; beyond these it starts anew, so its memory stays within some hundred MB.
_MAX_STATES = 300_000
_MAX_FITS = 300_000
_MAX_PIECES = 250_000
_NEVER = 1 << 60
_DECODE_STEP = 65_536


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``<base64> <rank>``."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class _State(dict):
    """Transitions ``byte: (next state, emitted ids)`` of one set of open encodings."""

    __slots__ = ("last", "tail", "open")

    def __init__(self, last: bytes | None, tail: bytes, open_: tuple[tuple[int, tuple[bytes, ...]], ...]) -> None:
        self.last = last  # the last token emitted
        self.tail = tail  # the bytes since the earliest open position
        self.open = open_  # (bytes since the position, tokens since the last emitted), the present position last


class BytePairEncoder:
    """Encodes pieces of text with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = _MAX_STATES) -> None:
        self.max_states = max_states
        self.ranks = ranks
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.fitting: dict[tuple[bytes | None, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.states: dict[tuple, _State] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first. States refer to each other, so they are emptied to free them at once."""
        for state in self.states.values():
            state.clear()
        self.start = _State(None, b"", ((0, ()),))
        self.states = {(None, b"", self.start.open): self.start}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes a token; None for bytes and for tokens that no merge makes."""
        if token not in self.halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == _NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _made(self, token: bytes) -> bool:
        """Whether the token's own bytes encode to it."""
        return len(token) == 1 or self._halves(token) is not None

    def _fits(self, before: bytes | None, token: bytes) -> bool:
        """Whether ``token`` may follow ``before``: together they encode to just these two.

        They do unless parts that touch at their border would merge before
        those parts are merged into their tokens. Undo the later merge of the
        two sides step by step, looking for such a pair.
        """
        if before is None:
            return self._made(token)
        key = (before, token)
        known = self.fitting.get(key)
        if known is not None:
            return known
        if len(self.fitting) >= _MAX_FITS:
            self.fitting.clear()
        ranks, left, right, limit = self.ranks, before, token, _NEVER
        fits = self._made(token)
        while fits:
            if ranks.get(left + right, _NEVER) < limit:
                fits = False
                break
            # Of two equal merges the left one comes first, hence the one more on the right side.
            from_left = ranks[left] if len(left) > 1 else -1
            from_right = ranks[right] if len(right) > 1 else -1
            if from_left < 0 and from_right < 0:
                break
            if from_left > from_right:
                left, limit = self._halves(left)[1], from_left
            else:
                right, limit = self._halves(right)[0], from_right + 1
        self.fitting[key] = fits
        return fits

    def _step(self, state: _State, byte: int) -> tuple[_State, bytes]:
        """Make the transition for a byte first met in this state."""
        ranks, beginnings, fitting = self.ranks, self.beginnings, self.fitting
        tail, still_open, found = state.tail + bytes((byte,)), [], None
        size = len(tail) - 1
        for length, tokens in state.open:
            token = tail[size - length :]
            if found is None and token in ranks:
                before = tokens[-1] if tokens else state.last
                fits = fitting.get((before, token))
                if self._fits(before, token) if fits is None else fits:
                    found = (*tokens, token)
            if token in beginnings:
                still_open.append((length + 1, tokens))
        if found is None:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        sure = len(found)
        for _, tokens in still_open:
            sure = min(sure, len(tokens))
            while tokens[:sure] != found[:sure]:
                sure -= 1
        still_open.append((0, found))
        last = found[sure - 1] if sure else state.last
        open_ = tuple([(length, tokens[sure:]) for length, tokens in still_open]) if sure else tuple(still_open)
        if all([tokens for _, tokens in open_]):
            last = None  # every open encoding has a later token, so this one decides nothing any more
        key = (last, tail[len(tail) - open_[0][0] :], open_)
        target = self.states.get(key)
        if target is None:
            if len(self.states) >= self.max_states:
                self.restart()
            target = self.states[key] = _State(*key)
        state[byte] = step = (target, self._pack(found[:sure]) if sure else b"")
        return step

    def _pack(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join(self.ranks[t].to_bytes(4, "little") for t in tokens)

    def encode_piece(self, piece: bytes) -> bytes:
        """The ids of one piece, each as four bytes, lowest first."""
        if piece in self.ranks:
            return self._pack([piece])
        state, out = self.start, []
        for byte in piece:
            state, ids = state.get(byte) or self._step(state, byte)
            if ids:
                out.append(ids)
        return b"".join(out) + self._pack(state.open[-1][1])

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, each as four bytes, lowest first."""
        pieces = self.pieces
        out = []
        for match in _SPLITTER.findall(text):
            ids = pieces.get(match)
            if ids is None:
                ids = self.encode_piece(match.encode("utf-8"))
                if len(match) <= 64:
                    if len(pieces) >= _MAX_PIECES:
                        pieces.clear()
                    pieces[match] = ids
            out.append(ids)
        return b"".join(out)


_SPLITTER = regex.compile(SPLIT)


def decode_stream(parts: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text for ids that arrive in parts.

    An incremental UTF-8 decoder holds back the bytes of a character that is
    not complete yet, as ids may end within one. Bytes that are no UTF-8
    become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield decoder.decode(b"".join([tokens[i] for i in ids.tolist()]))
    yield decoder.decode(b"", final=True)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of each text as binary, four bytes an id, lowest first; null and empty texts give no ids.

    The split pattern is applied to the whole text and each match is encoded
    on its own. No special tokens are recognised or added.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(shared.value)
        try:
            for texts in column:
                yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())
        finally:
            encoder.restart()

    return run(text)


def encode_and_prove(text: Column, ranks: dict[bytes, int], max_states: int = 100_000) -> Column:
    """A struct of the ``ids`` of each text, as :func:`encode` gives them, and whether they decode to it.

    Both happen in one worker, which holds the vocabulary once. A null text counts as empty.
    ``max_states`` bounds the memory of a worker and changes only the speed.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids: binary, decodes: boolean>")
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = BytePairEncoder(shared.value, max_states), _token_list(shared.value)
        try:
            for texts in column:
                ids, proofs = [], []
                for text in texts:
                    text = text.as_py() or ""
                    ids.append(encoder.encode(text))
                    proofs.append("".join(decode_stream(_parts(ids[-1]), tokens)) == text)
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(proofs, pa.bool_())], ["ids", "decodes"])
        finally:
            encoder.restart()

    return run(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The text of ids packed as by :func:`encode`; null gives an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _token_list(shared.value)
        for packed in column:
            yield pa.array(["".join(decode_stream(_parts(ids.as_py() or b""), tokens)) for ids in packed], pa.string())

    return run(ids)


def _token_list(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _parts(packed: bytes) -> Iterator[np.ndarray]:
    ids = np.frombuffer(packed, "<u4")
    return (ids[i : i + _DECODE_STEP] for i in range(0, len(ids), _DECODE_STEP))


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text of ``doc_id, text`` and return digests of both results.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the packed ids) and ``decoded_sha256`` (of the decoded text). A null text
    counts as empty. Ids and decoded texts never leave the worker that makes
    them, so only one text's ids are held at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = BytePairEncoder(shared.value), _token_list(shared.value)
        try:
            for batch in batches:
                sizes, encoded, decoded = [], [], []
                for text in batch.column(1):
                    ids = encoder.encode(text.as_py() or "")
                    digest = hashlib.sha256()
                    for part in decode_stream(_parts(ids), tokens):
                        digest.update(part.encode("utf-8"))
                    sizes.append(len(ids) // 4)
                    encoded.append(hashlib.sha256(ids).hexdigest())
                    decoded.append(digest.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )
        finally:
            encoder.restart()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
