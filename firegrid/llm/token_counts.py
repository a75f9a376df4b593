"""Token counts by merging many words at once.

Every distinct word goes through the tokenizer's own normaliser and
pre-tokenizer.  The resulting pre-tokens of a whole batch lie in one ragged
numpy array; each step applies the lowest-ranked pair of every sequence at the
same time, until no pair is left to merge, and the symbols that remain are
counted.
"""

from __future__ import annotations

import hashlib
import heapq
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.sentencepiece_codec import read_model
from firegrid.llm.worker import WordCache, remembered, with_python_columns
from firegrid.sources.tables import read_table

NO_PAIR = np.int64(1) << 30
#: Characters from which a word is merged on its own.
LONG = 500


class MergeTable:
    """Byte-pair merges as sorted arrays, for looking up many pairs at once."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.inner = {c: i for c, i in vocab.items() if len(c) == 1}
        self.last = {c: vocab[c + suffix] for c in self.inner if c + suffix in vocab}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where the two never merge."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def symbols(self, word: str) -> list[int]:
        """One symbol for each character, the last one with the mark of a word's end."""
        return [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]

    def count_long(self, word: str) -> int:
        """Symbols left of one long word: every place of the lowest-ranked pair merges in one step.

        Places wait under their rank, so a step costs as much as it merges, and
        a text without spaces takes time in proportion to its length.
        """
        symbols = np.array(self.symbols(word), np.int64)
        size = left = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        ranks = np.full(size + 1, NO_PAIR)
        waiting: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def look_up(at: np.ndarray) -> None:
            """Find the ranks of the pairs that begin at these places and let them wait."""
            ranks[at] = NO_PAIR
            at = at[after[at] < size]
            ranks[at] = self.rank(symbols[at], symbols[after[at]])
            at = at[ranks[at] < NO_PAIR]
            at = at[np.argsort(ranks[at], kind="stable")]
            for places in np.split(at, np.flatnonzero(np.diff(ranks[at])) + 1) if len(at) else ():
                rank = int(ranks[places[0]])
                if rank not in waiting:
                    heapq.heappush(due, rank)
                waiting.setdefault(rank, []).append(places)

        look_up(np.arange(size))
        while due:
            rank = heapq.heappop(due)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[ranks[at] == rank]  # others changed while they waited
            if not len(at):
                continue
            # Of pairs that overlap, as in "aaa", every second one merges, from the left.
            begins = np.flatnonzero(np.append(True, at[1:] != after[at[:-1]]))
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))) % 2 == 0]
            gone = after[at]
            symbols[at], ranks[gone], after[at] = self.merged[rank], NO_PAIR, after[gone]
            inside = after[at] < size
            before[after[at[inside]]] = at[inside]
            left -= len(at)
            look_up(np.unique(np.concatenate([at, before[at][before[at] >= 0]])))
        return left

    def count(self, words: list[str]) -> np.ndarray:
        """Symbols left of each non-empty word once nothing merges any more."""
        if long := [i for i, w in enumerate(words) if len(w) >= LONG]:
            counts = np.zeros(len(words), np.int64)
            counts[long] = [self.count_long(words[i]) for i in long]
            short = [i for i, w in enumerate(words) if len(w) < LONG]
            counts[short] = self.count([words[i] for i in short]) if short else []
            return counts
        symbols = np.array([i for w in words for i in self.symbols(w)], np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        counts, owner = sizes.copy(), np.arange(len(words))
        ends = np.cumsum(sizes) - 1
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), NO_PAIR)
        ranks[ends] = NO_PAIR
        while len(owner):
            starts = np.cumsum(sizes) - sizes
            # The lowest rank of each sequence, and among equal ranks the leftmost pair.
            best = np.minimum.reduceat((ranks << 32) | np.arange(len(ranks)), starts)
            going = (best >> 32) < NO_PAIR
            at = best[going] & 0xFFFFFFFF
            symbols[at] = self.merged[ranks[at]]
            ranks[at] = ranks[at + 1]
            keep = np.repeat(going, sizes)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, ranks, at = symbols[keep], ranks[keep], moved[at]
            owner, sizes = owner[going], sizes[going] - 1
            counts[owner] -= 1
            if not len(owner):
                break
            starts = np.cumsum(sizes) - sizes
            after = at[at + 1 < starts + sizes]
            ranks[after] = self.rank(symbols[after], symbols[after + 1])
            before = at[at > starts] - 1
            ranks[before] = self.rank(symbols[before], symbols[before + 1])
        return counts


def _counter(data: bytes):
    """Function from texts to their token counts, kept by the worker."""
    from tokenizers import Tokenizer

    spec = json.loads(data)
    if spec["model"].get("type", "BPE") != "BPE":
        raise ValueError("only byte-pair models have merge ranks")
    tokenizer, table = Tokenizer.from_str(data.decode()), MergeTable(spec["model"])
    special = [t["content"] for t in spec.get("added_tokens", [])]

    def pieces(text: str) -> list[str]:
        plain = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def count(texts: list[str]) -> list[int]:
        parts = [[] if any(s in t for s in special) else pieces(t) for t in texts]
        flat = [p for ps in parts for p in ps]
        sums = np.concatenate([[0], np.cumsum(table.count(flat))]) if flat else np.zeros(1, np.int64)
        ends = np.cumsum([len(ps) for ps in parts])
        counts = (sums[ends] - sums[ends - [len(ps) for ps in parts]]).tolist()
        for i, text in enumerate(texts):
            if text and not parts[i]:  # special strings are the library's to find
                counts[i] = len(tokenizer.encode(text, add_special_tokens=False).ids)
        return counts

    # If white space only separates words, each word can be counted once and looked up afterwards.
    if pieces("a b") != pieces("a") + pieces("b"):
        return lambda texts: count([t or "" for t in texts])
    cache = WordCache(count)

    def lookup(texts: list[str | None]) -> list[int]:
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        cache.learn(words)
        return [sum(map(cache.__getitem__, parts)) for parts in words]

    return lookup


def count_tokens(texts: DataFrame, tokenizer: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: the tokens that the ``tokenizers`` library makes of each whole text.

    ``tokenizer`` holds a byte-pair tokenizer file.  No begin or end tokens are
    counted; special strings inside a text count as the library treats them.  A
    null or empty text has none.
    """

    def start():
        counter = remembered(("counts", hashlib.sha256(tokenizer).digest()), lambda: _counter(tokenizer))
        return lambda values: [counter(values)]

    return with_python_columns(texts, [text], [("n_tokens", "bigint", pa.int64())], start)


def document_token_counts(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None, context: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``context`` tokens."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    counted = count_tokens(documents, read_model(tokenizer_dir, "word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context).alias("over_limit"),
    )
