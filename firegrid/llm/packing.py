"""Packing of tokenised examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments and tokens that bear
loss.  It is filled with the example whose demand has the largest dot product
with the room that is left, so that examples heavy in one respect meet
sequences with room in that respect.  If no example fits, one is cut to fill
the rest.  Every task packs its own rows from a pool of bounded size; nothing
is shuffled.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.sentencepiece_codec import read_model
from firegrid.llm.worker import WordCache, remembered
from firegrid.sources.tables import read_table


@dataclass(frozen=True)
class Limits:
    """What one training sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass
class Piece:
    """A stretch of an example's ids that is not placed yet; ids before ``target`` bear no loss."""

    key: int | None
    ids: bytes
    start: int
    end: int
    target: int

    def loss(self, length: int) -> int:
        """Loss-bearing ids among the first ``length``."""
        return min(length, max(0, self.start + length - self.target))

    def fitting(self, tokens: int, loss: int) -> int:
        """The longest beginning that needs no more than this room."""
        return min(self.end - self.start, tokens, max(0, self.target - self.start) + loss)

    def cut(self, length: int) -> Piece:
        """Take off the first ``length`` ids."""
        head = Piece(self.key, self.ids, self.start, self.start + length, self.target)
        self.start += length
        return head


class Packer:
    """Fills sequences from a pool of pieces, each of which fits an empty sequence."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pool: list[Piece] = []
        self.demand = np.zeros((0, 3))

    def add(self, pieces: list[Piece]) -> list[list[Piece]]:
        """Put examples into the pool; parts as long as a sequence are returned as such."""
        full, most = [], self.limits
        for piece in pieces:
            while piece.start < piece.end:
                part = piece.cut(piece.fitting(most.tokens, most.loss_tokens))
                if part.end - part.start == most.tokens:
                    full.append([part])
                else:
                    self.pool.append(part)
        new = self.pool[len(self.demand) :]
        rows = [(p.end - p.start, 1, p.loss(p.end - p.start)) for p in new]
        self.demand = np.concatenate([self.demand, np.array(rows, float).reshape(-1, 3)])
        return full

    def _take(self, at: int) -> Piece:
        """Remove a piece from the pool; the last one moves to its place."""
        piece, last = self.pool[at], self.pool.pop()
        if at < len(self.pool):
            self.pool[at], self.demand[at] = last, self.demand[-1]
        self.demand = self.demand[:-1]
        return piece

    def sequence(self) -> list[Piece]:
        """Fill one sequence from the pool."""
        room, placed = self.size.copy(), []
        while self.pool and room[0] >= 1 and room[1] >= 1:
            score = self.demand @ (room / self.size**2)
            score[(self.demand > room).any(axis=1)] = -1
            best = int(score.argmax())
            if score[best] >= 0:
                room -= self.demand[best]
                placed.append(self._take(best))
                continue
            # Nothing fits: the piece that can give most fills the rest.
            longest = int(self.demand[:, 0].argmax())
            piece = self.pool[longest]
            length = piece.fitting(int(room[0]), int(room[2]))
            if not length:
                break
            head = piece.cut(length)
            placed.append(head)
            room -= (length, 1, head.loss(length))
            rest = piece.end - piece.start
            self.demand[longest] = (rest, 1, piece.loss(rest))
        return placed


def _quick_encoder(spec: dict):
    """The same byte-pair vocabulary on tiktoken, which encodes single words several times faster.

    It merges by id, so None is returned unless ids follow the order of merges
    and the text is split in the usual way.  The function returns nothing for a
    word that holds a special string, which is the tokenizer's own to find.
    """
    import tiktoken

    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    vocab, special = model["vocab"], [t["content"] for t in spec.get("added_tokens", [])]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = np.array([vocab[a + b] for a, b in pairs])
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if spec.get("normalizer") or not usual or (np.diff(order) <= 0).any():
        return None
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(value.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    core = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    marks = {s[0] for s in special if s}

    def quick(word: str) -> bytes | None:
        if any(m in word for m in marks) and any(s in word for s in special):
            return None
        return array("I", core.encode_ordinary(word)).tobytes()

    return quick


def _byte_pairs(data: bytes):
    """Function from texts to their ids as little-endian 32-bit numbers, kept by the worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode())
    other_space = re.compile(r"[^\S \n]").search

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    quick = _quick_encoder(json.loads(data))
    cache = WordCache(encode if quick is None else lambda words: [quick(w) or encode([w])[0] for w in words])
    # A space belongs to the word after it, and a line break stands alone, if no other white space is near.
    probe = "One two, three.\nFour"
    by_word = b"".join(encode(["One", " two,", " three.", "\n", "Four"])) == encode([probe])[0]

    def words(text: str) -> list[str] | None:
        near = "  " in text or " \n" in text or "\n " in text or "\n\n" in text or "\0" in text
        if near or not by_word or other_space(text):
            return None
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def lookup(texts: list[str | None]) -> list[bytes]:
        parts = [words(t or "") for t in texts]
        whole = iter(encode([t for t, p in zip(texts, parts) if p is None]))
        # Only the library's own calls are worth collecting; otherwise new words are encoded as they are met.
        cache.learn([p for p in parts if p is not None] if quick is None else [])
        return [next(whole) if p is None else b"".join(map(cache.__getitem__, p)) for p in parts]

    return lookup


#: Columns of a placed piece, after its example's key.
PIECES = {
    "start": pa.int64(),
    "length": pa.int64(),
    "n_loss": pa.int64(),
    "token_bytes": pa.binary(),
    "example_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
}


def pack_texts(
    texts: DataFrame,
    tokenizer: bytes,
    end_id: int,
    limits: Limits = Limits(),
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    pool: int = 2048,
) -> DataFrame:
    """Tokenise examples and pack them into sequences; returns one row per placed piece.

    Each example is its optional ``prompt``, whose tokens bear no loss, then its
    ``text`` and ``end_id``.  Nulls count as empty, so that every row, repeated
    ones and those with a null key too, has at least one token and is placed.
    ``token_bytes`` holds a piece's ids as little-endian 32-bit numbers,
    ``start`` its place in the example and ``offset`` its place in the sequence.
    Other columns of the input are left out.  Up to ``pool`` pieces wait in a
    task; the last sequence of each task may stay short.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    end = int(end_id).to_bytes(4, "little")
    inputs = texts.select(
        texts[key].cast("bigint"), texts[text].alias("text"), *([texts[prompt].alias("prompt")] if prompt else [])
    )

    def run(batches):
        encode = remembered(("pairs", hashlib.sha256(tokenizer).digest()), lambda: _byte_pairs(tokenizer))
        packer, number = Packer(limits), TaskContext.get().partitionId() << 32

        def rows(sequences: list[list[Piece]]):
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    n = p.end - p.start
                    out.append((p.key, p.start, n, p.loss(n), p.ids[4 * p.start : 4 * p.end], len(p.ids) // 4, number, offset))
                    offset += n
                number += 1
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), *PIECES.values()])]
                yield pa.RecordBatch.from_arrays(columns, names=[key, *PIECES])

        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                part = whole.slice(at, 256)
                ids = encode(part.column(1).to_pylist())
                before = encode(part.column(2).to_pylist()) if prompt else [b""] * len(ids)
                examples = [
                    Piece(k, b + i + end, 0, (len(b) + len(i)) // 4 + 1, len(b) // 4)
                    for k, b, i in zip(part.column(0).to_pylist(), before, ids)
                ]
                yield from rows(packer.add(examples))
                while len(packer.pool) > pool:
                    yield from rows([packer.sequence() for _ in range(64) if len(packer.pool) > pool // 2])
        while packer.pool:
            yield from rows([packer.sequence()])

    kinds = [f"{name} {'binary' if kind == pa.binary() else 'bigint'}" for name, kind in PIECES.items()]
    return inputs.mapInArrow(run, ", ".join([f"`{key}` bigint", *kinds]))


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of 1,024 tokens, described by checksums instead of ids."""
    pieces = pack_texts(documents, read_model(tokenizer_dir, "byte_bpe_50k.json"), end_id=0)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_bytes").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def document_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of all documents: where each piece of each document lies."""
    return packed_documents(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_dir)
