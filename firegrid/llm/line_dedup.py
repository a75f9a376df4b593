"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines cuts each text into chunks
of a few lines.  A cut depends only on the lines around it, so a passage is cut
alike wherever it stands.  Chunks with equal hashes are compared byte by byte;
the first occurrence stays and the others are removed.

Passages of 50 words or more go to the word, wherever their lines begin and end.
The lowest hash of a few words within each stretch of 50 words is its anchor,
so equal stretches have equal anchors.  Only stretches whose anchor repeats are
compared, word by word; neighbouring ones with one anchor travel as one string.

The hashes of all texts are counted first, so the texts themselves are shuffled
once, to cut out what may repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.substring_dedup import compare_strings, frequent_words, merged_stretches
from firegrid.llm.worker import with_python_columns
from firegrid.session import discard, store
from firegrid.sources.tables import read_table

#: Marks cuts within a string; no valid text holds a lone surrogate.
_CUT = "\ud800"
#: Words of the shortest chunk that goes; two short sentences alike are no copy.
_FEWEST = 8
#: Strings that a task remembers having sent.
_REMEMBERED = 200_000
#: Words of the shortest passage that goes wherever it stands, and of an anchor in it.
PASSAGE, _ANCHOR = 50, 16
_BASE = 0x9E3779B97F4A7C15


def lines(text: str) -> list[str]:
    """A text cut after each line break, and after each sentence of a longer line."""
    return text.replace("\n", "\n" + _CUT).replace(". ", ". " + _CUT).split(_CUT)


def line_chunks(text: str) -> list[tuple[int, int, int]]:
    """(start, stop, hash) of each chunk of two lines and eight words or more.

    A chunk ends where the rolling hash over two lines is lower than at both
    neighbouring lines.
    """
    from xxhash import xxh3_64_intdigest

    parts = lines(text)
    if len(parts) < 2:
        return []
    hashes = np.array([xxh3_64_intdigest(p.rstrip().encode()) for p in parts], np.uint64)
    rolling = hashes * np.uint64(0x9E3779B97F4A7C15)
    rolling[1:] ^= hashes[:-1] >> np.uint64(7)
    rolling *= np.uint64(0xBF58476D1CE4E5B9)
    lowest = (rolling[1:-1] < rolling[:-2]) & (rolling[1:-1] < rolling[2:])
    cuts = [0, *(np.flatnonzero(lowest) + 2).tolist(), len(parts)]
    at = [0, *np.cumsum([len(p) for p in parts]).tolist()]
    found = []
    for first, last in zip(cuts, cuts[1:]):
        if last - first > 1 and len((chunk := text[at[first] : at[last]].rstrip()).split(None, _FEWEST - 1)) == _FEWEST:
            digest = xxh3_64_intdigest(chunk.encode())
            found.append((at[first], at[last], digest - (1 << 64) if digest >> 63 else digest))
    return found


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2^64."""
    low = np.full(4096, base, np.uint64)
    high = np.full(n // 4096 + 1, pow(base, 4096, 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return (np.cumprod(high)[:, None] * np.cumprod(low)).ravel()[:n]


def _slide(pick, values: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``n`` neighbouring values."""
    width = 1
    while 2 * width <= n:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (n - width)], values[n - width :]) if n > width else values


class Words:
    """Words of several texts with hashes of any number of neighbouring ones.

    A word ends at white space; a Chinese or Japanese character is a word.
    ``starts`` and ``ends`` are byte positions in the joined texts.
    """

    def __init__(self, texts: list[str]):
        parts = [t.encode() for t in texts]
        self.bytes = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        blank = (self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13))
        opens = ~blank
        opens[1:] &= blank[:-1] | ((self.bytes[1:] >= 0xE3) & (self.bytes[1:] <= 0xE9))
        self.starts = np.flatnonzero(opens)
        # A word ends where white space or the next word begins.
        spaces = np.flatnonzero(blank)
        after = spaces[np.searchsorted(spaces, self.starts)]
        self.ends = np.minimum(after, np.append(self.starts[1:], len(self.bytes)))
        self.offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
        self.first = np.searchsorted(self.starts, self.offsets)  # each text's first word

    def hashes(self, n: int) -> np.ndarray:
        """Hash of the bytes from each word to the end of the ``n``-th from it."""
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum((self.bytes + np.uint64(1)) * _powers(_BASE, len(self.bytes)), out=sums[1:])
        at = self.starts[: len(self.starts) - n + 1]
        x = (sums[self.ends[n - 1 :]] - sums[at]) * _powers(pow(_BASE, -1, 1 << 64), len(self.bytes))[at]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each few words, lowest of them in each passage); 0 where a passage would leave its text."""
        few = self.hashes(_ANCHOR)
        lowest = _slide(np.minimum, few, PASSAGE - _ANCHOR + 1)
        for end in self.first[1:]:
            lowest[max(0, end - PASSAGE + 1) : end] = 0
        return few, lowest


def _marks(bodies: list[str | None]) -> tuple[list[list[int]], list[int]]:
    """Hashes of each text's chunks and anchors, once for each place, and the length of texts that have anchors."""
    words = Words([b or "" for b in bodies])
    found = [[c[2] for c in line_chunks(b or "")] for b in bodies]
    if len(words.starts) < PASSAGE:
        return found, [0] * len(bodies)
    few, lowest = words.anchors()
    edge = np.zeros(PASSAGE - _ANCHOR, np.uint64)
    chosen = np.flatnonzero(few == _slide(np.maximum, np.concatenate([edge, lowest, edge]), PASSAGE - _ANCHOR + 1))
    cuts = np.searchsorted(chosen, words.first)
    anchors = few[chosen].view(np.int64)
    sizes = [len(b or "") if z > a else 0 for b, a, z in zip(bodies, cuts, cuts[1:])]
    return [f + anchors[a:z].tolist() for f, a, z in zip(found, cuts, cuts[1:])], sizes


def _repeats_of_itself(words: Words, at: np.ndarray) -> list[dict]:
    """Stretches of words in which a text repeats one of its own passages, given where suspected ones begin.

    A passage that overlaps its first occurrence leaves that whole.
    """
    hashes = words.hashes(PASSAGE)[at]
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    source = at[first[same]]
    again = np.maximum(at, source + PASSAGE)
    late = (source < at) & (again < at + PASSAGE)
    spans = [{"start": a, "windows": b - a - PASSAGE + 1} for a, b in zip(again[late].tolist(), (at[late] + PASSAGE).tolist())]
    return merged_stretches(spans, PASSAGE)


def _suspects(codes: dict[bytes, bytes]):
    """Function that cuts out of texts what has a wanted hash.

    Chunks come with their bytes and place in characters; strings of passages
    with their first word and, as ``stop``, nothing; a string that the task has
    sent for a smaller key comes as its number of windows.  Stretches in which
    a text repeats itself have no hash.
    """
    sent: dict[bytes, int] = {}

    def cut(key: int, body: str, wanted: list[int]) -> list[dict]:
        marks = set(wanted)
        rows = [(h, a, b, 0, body[a:b].rstrip().encode()) for a, b, h in line_chunks(body) if h in marks]
        words = Words([body])
        if len(words.starts) >= PASSAGE:
            lowest = words.anchors()[1][: len(words.starts) - PASSAGE + 1].view(np.int64)
            at = np.flatnonzero(np.isin(lowest, np.array(wanted, np.int64)))
            if len(at):
                rows += [(None, s["start"], s["stop"], 0, None) for s in _repeats_of_itself(words, at)]
                fresh = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(lowest[at], prepend=0) != 0))
                counts = np.diff(np.append(fresh, len(at))).tolist()
                raw = words.bytes.tobytes()
                spelt = [raw[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist())]
                spelt = [codes.get(word) or b" " + word for word in spelt]
                for begin, count in zip(at[fresh].tolist(), counts):
                    packed = b"".join(spelt[begin : begin + count + PASSAGE - 1])
                    known = sent.setdefault(packed, key) < key
                    sent[packed] = min(sent[packed], key)
                    rows.append((int(lowest[begin]), begin, None, count if known else 0, None if known else packed))
        if len(sent) > _REMEMBERED:
            sent.clear()
        return [dict(zip(("hash", "start", "stop", "windows", "packed"), row)) for row in rows]

    return lambda keys, bodies, wanted: [list(map(cut, keys, bodies, wanted))]


def _without(body: str | None, chunks: list[dict] | None, passages: list[dict] | None) -> tuple[str | None, list[dict]]:
    """A text without its chunks (in characters) and passages (in words), and what went, in characters."""
    spans = [(s["start"], s["stop"]) for s in chunks or []]
    if passages:
        words = Words([body])
        # Positions count characters: bytes that do not continue one.
        chars = np.concatenate([[0], np.cumsum((words.bytes & 0xC0) != 0x80)])
        place = chars[np.append(words.starts, len(words.bytes) - 1)]
        spans += [(int(place[s["start"]]), int(place[s["stop"]])) for s in passages]
    gone: list[dict] = []
    for start, stop in sorted(spans):
        if gone and start <= gone[-1]["stop"]:
            gone[-1]["stop"] = max(gone[-1]["stop"], stop)
        else:
            gone.append({"start": start, "stop": stop})
    if gone:
        ends = [0, *(s["stop"] for s in gone)]
        body = "".join([body[a:b] for a, b in zip(ends, [*(s["start"] for s in gone), len(body)])])
    return body, gone


def repeated_places(rows: DataFrame) -> DataFrame:
    """(key, own, chunks, passages) of ``rows`` (key, own, twin, body) with anything that repeats.

    ``chunks`` are in characters, ``passages`` in words.  Texts are ordered by
    key alone, so what only different texts of one key share as passages stays.
    """
    rows = rows.where("key is not null")
    added = [("marks", "array<bigint>", pa.list_(pa.int64())), ("size", "int", pa.int32())]
    found = with_python_columns(rows, ["body"], added, lambda: _marks, rows=64)
    found = store(found.where(F.size("marks") > 0).drop("body"), "marks")
    # A copy of a whole text repeats it from end to end and needs no comparison.
    texts = found.where("size > 0").select("key", "own", "twin", "size")
    originals = texts.groupBy("own", "twin").agg(F.min("key").alias("first"))
    copies = store(texts.join(originals, ["own", "twin"]).where("key > first").select("key", "own", "size").distinct(), "copies")

    marks = found.join(copies, ["key", "own"], "left_anti").select("key", F.explode("marks").alias("mark"))
    repeated = marks.groupBy("mark").count().where("count > 1").select("mark")
    wanted = marks.join(repeated, "mark", "left_semi").groupBy("key").agg(F.collect_set("mark").alias("wanted"))

    names = {"hash": pa.int64(), "start": pa.int32(), "stop": pa.int32(), "windows": pa.int32(), "packed": pa.binary()}
    kind = "array<struct<hash:bigint,start:int,stop:int,windows:int,packed:binary>>"
    codes = frequent_words(rows.select("body"))
    texts = rows.where("body is not null").select("key", "own", "body").join(wanted, "key")
    added = [("found", kind, pa.list_(pa.struct(list(names.items()))))]
    pieces = with_python_columns(texts, ["key", "body", "wanted"], added, lambda: _suspects(codes), rows=64)
    pieces = store(pieces.select("key", "own", F.inline("found")), "pieces")
    discard(found)

    # Grouping by the bytes themselves is the comparison; the hash only spreads the work.
    chunks = pieces.where("hash is not null and stop is not null")
    first = chunks.groupBy("hash", "packed").agg(F.min(F.struct("key", "start", "own")).alias("first")).select("first.*")
    chunks = chunks.select("key", "own", "start", "stop").join(first, ["key", "start", "own"], "left_anti")
    chunks = chunks.unionByName(copies.select("key", "own", F.lit(0).alias("start"), F.col("size").alias("stop")))
    strings = pieces.where("stop is null").withColumnRenamed("hash", "bucket")
    passages = compare_strings(strings.select("bucket", "key", "own", "start", "windows", "packed"), PASSAGE)
    passages = passages.withColumn("stop", F.expr(f"start + windows + {PASSAGE - 1}")).drop("windows")
    passages = passages.unionByName(pieces.where("hash is null").select("key", "own", "start", "stop"))
    span = F.struct("start", "stop")
    both = chunks.withColumn("chunk", F.lit(True)).unionByName(passages.withColumn("chunk", F.lit(False)))
    listed = both.groupBy("key", "own").agg(
        F.collect_set(F.when(F.col("chunk"), span)).alias("chunks"), F.collect_set(F.when(~F.col("chunk"), span)).alias("passages")
    )
    return store(listed, "repeated-places")


def remove_repeated_lines(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``texts`` without repeated chunks of lines and passages, and ``removed``: their (start, stop) in the old text.

    Of each chunk, and of each passage of 50 words or more, that occurs more
    than once, within a text or across texts, the occurrence with the smallest
    ``key`` (a whole number) and place stays.  Every row is
    kept, even if nothing of its text is left.  Null and empty texts stay as they
    are, and so do rows without a key, which do not count as occurrences either;
    equal rows are treated alike.  An input column called ``removed`` is replaced;
    any other stays.
    """
    own = F.hash(text)
    rows = texts.select(F.col(key).cast("bigint").alias("key"), own.alias("own"), F.xxhash64(text).alias("twin"), F.col(text).alias("body"))
    base = texts.drop("removed")
    # The places are stored, so their size decides how the texts meet them.
    places = repeated_places(rows).select(F.struct("key", "own").alias("at"), F.struct("chunks", "passages").alias("gone"))
    mark = next(name for name in map("gone{}".format, range(len(base.columns) + 1)) if name not in base.columns)
    places = places.withColumnRenamed("gone", mark)
    joined = base.join(places, (base[key] == places["at.key"]) & (F.hash(base[text]) == places["at.own"]), "left").select(*(base[c] for c in base.columns), places[mark])

    def rest():
        return lambda bodies, found: list(zip(*(_without(b, **(f or {"chunks": None, "passages": None})) for b, f in zip(bodies, found))))

    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    added = [(text, "string", pa.string()), ("removed", "array<struct<start:int,stop:int>>", span)]
    return with_python_columns(joined, [text, mark], added, rest).select(*base.columns, "removed")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document holds already."""
    return remove_repeated_lines(read_table(spark, root, "documents", ["doc_id", "text"]))
