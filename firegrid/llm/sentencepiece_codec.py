"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed here, and its normaliser, white-space marker, scores
and byte fallback are rebuilt as a ``tokenizers`` tokenizer.  Texts are then
encoded word by word, each distinct word once per worker; every word's ids are
compared with those of the sentencepiece library at that moment, so parity is
known for each document and not for a sample.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.worker import WordCache, remembered, with_python_columns
from firegrid.sources.tables import read_table

MARKER = "▁"
#: Piece types and model types as the model format numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    """The parts of a SentencePiece model that decide how a text is split."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    merge_spaces: bool = True


def _fields(data: bytes):
    """(number, value) of each field of a serialised protocol-buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        wire = key & 7
        if wire == 0:
            value, at = varint(at)
        else:
            size, at = (8, at) if wire == 1 else (4, at) if wire == 5 else varint(at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """Read a serialised model: pieces (field 1), trainer (2) and normaliser (3) settings."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix = bool(rules.get(3, 1))
            model.merge_spaces = bool(rules.get(4, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model


def build_tokenizer(model: PieceModel):
    """The same tokenizer on the ``tokenizers`` library."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.kind == BPE:
        vocab = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        scores = {piece: score for piece, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [
            (-score, vocab[piece], piece[:cut], piece[cut:])
            for piece, score in scores.items()
            for cut in range(1, len(piece))
            if piece[:cut] in scores and piece[cut:] in scores
        ]
        core = models.BPE(
            vocab,
            [(left, right) for _, _, left, right in sorted(merges)],
            unk_token=model.pieces[unknown][0] if unknown is not None else None,
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    else:
        # Pieces that no text may match keep their ids and get a score that no split would choose.
        open_pieces = [(p, s if kind in (NORMAL, USER_DEFINED) else -1e6) for p, s, kind in model.pieces]
        core = models.Unigram(open_pieces, unk_id=unknown, byte_fallback=model.byte_fallback)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.merge_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    back = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(back + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix)
    return tokenizer


def splits_at_spaces(model: PieceModel) -> bool:
    """Whether a text may be cut before each run of spaces without changing its pieces.

    True if spaces are kept as they are and no piece holds the marker after
    another character, so that no piece can reach over such a cut.
    """
    plain = not model.charsmap and not model.merge_spaces and model.dummy_prefix
    inner = re.compile(f"[^{MARKER}]{MARKER}")
    return plain and not any(inner.search(p) for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))


_RUNS = re.compile(" +[^ ]*")


def _words(text: str) -> list[str]:
    """The text cut before each run of spaces, each part without its first space."""
    if not text:
        return []
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [part[1:] for part in _RUNS.findall(" " + text)]


def _encoder(data: bytes):
    """Function from texts to (ids, whether sentencepiece gives the same ids), kept by the worker."""
    import sentencepiece

    model = parse_model(data)
    tokenizer = build_tokenizer(model)
    judge = sentencepiece.SentencePieceProcessor(model_proto=data)

    def compare(texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        ours = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [(np.array(a, "<i4"), a == b) for a, b in zip(ours, judge.encode(texts, num_threads=1))]

    if not splits_at_spaces(model):
        return lambda texts: compare([t or "" for t in texts])

    differing: set[str] = set()  # words that sentencepiece splits otherwise

    def compare_words(words: list[str]) -> list[bytes]:
        # The normaliser only adds markers here, so the model can take the words directly.
        ours = [[t.id for t in tokenizer.model.tokenize(MARKER + w.replace(" ", MARKER))] for w in words]
        # The part after a text's last space may be empty: its only piece is the marker.
        theirs = [x if w else lone for w, x in zip(words, judge.encode(words, num_threads=1))]
        differing.update(w for w, a, b in zip(words, ours, theirs) if a != b)
        return [array("i", ids).tobytes() for ids in ours]

    lone = judge.encode("a ")[len(judge.encode("a")) :]
    cache = WordCache(compare_words)

    def encode(texts: list[str | None]) -> list[tuple[np.ndarray, bool]]:
        words = [_words(t or "") for t in texts]
        cache.learn(words)
        return [
            (np.frombuffer(b"".join(map(cache.__getitem__, parts)), "<i4"), not differing or differing.isdisjoint(parts))
            for parts in words
        ]

    return encode


def _decoder(model: PieceModel):
    """Function from ids to text: joins the pieces' bytes, and leaves broken UTF-8 to the library."""
    tokenizer = build_tokenizer(model)
    parts = [
        bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARKER, " ").encode()
        for piece, _, kind in model.pieces
    ]

    def decode(ids: list[int]) -> str:
        try:
            text = b"".join([parts[i] for i in ids]).decode()
        except UnicodeDecodeError:
            return tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if model.dummy_prefix and text[:1] == " " else text

    return decode


def encode(texts: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``same_as_sentencepiece`` to every row.

    Begin and end tokens are not added.  A null or empty text has no tokens.
    ``same_as_sentencepiece`` is true if the sentencepiece library gives the
    same ids for every part of the text.
    """

    def start():
        encoder = remembered(("pieces", hashlib.sha256(model).digest()), lambda: _encoder(model))
        return lambda values: zip(*encoder(values))

    added = [("token_ids", "array<int>", pa.list_(pa.int32())), ("same_as_sentencepiece", "boolean", pa.bool_())]
    return with_python_columns(texts, [text], added, start)


def decode(tokens: DataFrame, model: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for; null ids give an empty text."""

    def start():
        decoder = remembered(("unpieces", hashlib.sha256(model).digest()), lambda: _decoder(parse_model(model)))
        return lambda rows: [[decoder(r or []) for r in rows]]

    return with_python_columns(tokens, [ids], [(to, "string", pa.string())], start)


def read_model(tokenizer_dir: str | None, name: str) -> bytes:
    """A tokenizer file of the folder, which defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of every document, with proof of parity and of the way back.

    Per document: its ids, their number, whether sentencepiece agrees and
    whether decoding returns the text (null counts as empty).
    """
    model = read_model(tokenizer_dir, "piece_bpe_32k.model")
    coded = decode(encode(read_table(spark, root, "documents", ["doc_id", "text"]), model), model)
    return coded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        "same_as_sentencepiece",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )
