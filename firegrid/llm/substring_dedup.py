"""Removal of word sequences that an earlier document holds already, by super-k-mer partitioning.

A window is ``words`` consecutive words of one text.  The lowest hash of a few
neighbouring words in a window names its bucket; consecutive windows with the
same lowest hash travel there as one packed string, so the overlap of windows
is sent once and not for every window.  In a bucket the windows are sorted as
bytes, and the first of each run of equal ones names the earliest document.

The strings hold frequent words as short codes, which a sample of the texts
provides; any other word is spelt out, so equal strings still mean equal words.

A string that a task has sent already is not sent again: its repeats in later
documents are settled on the spot, so a passage that a third of all documents
share reaches its bucket once per task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.worker import slices_of_text, with_python_columns
from firegrid.session import shuffles_removed, store
from firegrid.sources.tables import read_table

#: Neighbouring words whose hash can name a bucket.
_FEW = 3
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Texts whose words decide which ones get codes; this changes what is shuffled, never a result.
_SAMPLE = 4_000
#: Strings that a task remembers having sent.
_REMEMBERED = 700_000
#: Strings of one bucket that are compared in memory.
_BUCKET_ROWS = 100_000


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: what stands between ASCII white space."""
    return text.encode().split() if text else []


# Bytes that no word holds, as they are white space or never occur in UTF-8.  A space begins a word that is spelt
# out; a tab or line break begins a code of three bytes, and any other of these bytes one of two.
_SHORT = b"\v\f\r\xc0\xc1\xf5\xf6\xf7\xf8\xf9\xfa\xfb\xfc\xfd\xfe\xff"
_CODES = [bytes([lead, i]) for lead in _SHORT for i in range(256)]
_CODES += [bytes([lead, i >> 8, i & 255]) for lead in b"\t\n" for i in range(65_536)]
_CODED_WORD = re.compile(rb"[\v\f\r\xc0\xc1\xf5-\xff].|[\t\n]..| [^\t-\r \xc0\xc1\xf5-\xff]*", re.DOTALL)


def frequent_words(bodies: DataFrame) -> dict[bytes, bytes]:
    """Codes of the most frequent words in some of the texts."""

    def count(batches):
        for batch in batches:
            words = Counter(chain.from_iterable(map(split_words, batch.column(0).to_pylist())))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    counted = bodies.limit(_SAMPLE).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n"), "word").limit(len(_CODES)).collect()
    return {bytes(row.word): code for row, code in zip(most, _CODES)}


def super_windows(texts_words: list[list[bytes]], words: int, codes: dict[bytes, bytes]) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(text, first word, windows, bucket, packed words) of each run of windows with one lowest hash."""
    from xxhash import xxh3_64_intdigest

    flat = list(chain.from_iterable(texts_words))
    if len(flat) < words:
        return
    sizes = [len(w) for w in texts_words]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.cumsum([0, *sizes])
    hashes = np.fromiter(map(xxh3_64_intdigest, flat), np.uint64, len(flat))
    few = min(_FEW, words)
    mixed = sum(hashes[i : len(flat) - few + 1 + i] * np.uint64(_MIX[i]) for i in range(few))
    mixed ^= mixed >> np.uint64(32)
    lowest = np.lib.stride_tricks.sliding_window_view(mixed, words - few + 1).min(axis=1)
    inside = owner[: len(lowest)] == owner[words - 1 :]
    fresh = np.ones(len(lowest), bool)
    fresh[1:] = (lowest[1:] != lowest[:-1]) | (owner[1 : len(lowest)] != owner[: len(lowest) - 1])
    cuts = np.flatnonzero(fresh | ~inside)
    ends = np.append(cuts[1:], len(lowest))
    kept = inside[cuts]
    cuts, ends = cuts[kept], ends[kept]
    places = owner[cuts], cuts - offset[owner[cuts]], ends - cuts, (lowest[cuts] >> np.uint64(32)).view(np.int64)
    coded = [codes.get(word) or b" " + word for word in flat]
    for a, b, text, start, count, bucket in zip(cuts.tolist(), ends.tolist(), *(p.tolist() for p in places)):
        yield text, start, count, bucket, b"".join(coded[a : b + words - 1])


def _send(words: int, codes: dict[bytes, bytes]):
    """Task that turns (key, own, body) into packed strings, and into windows known to be repeats (without a string)."""
    names = "bucket", "key", "own", "start", "windows", "packed"
    kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()

    def run(batches):
        sent: dict[bytes, int] = {}
        for keys, owns, bodies in slices_of_text(batches, text=2):
            order = sorted(range(len(keys)), key=keys.__getitem__)  # earlier documents first
            rows: list[list] = []
            for at, start, count, bucket, packed in super_windows([split_words(bodies[i]) for i in order], words, codes):
                key = keys[order[at]]
                if sent.get(packed, key) < key:
                    last = rows[-1] if rows else None
                    if last and last[5] is None and last[1] == key and last[2] == owns[order[at]] and last[3] + last[4] == start:
                        last[4] += count
                        continue
                    packed = None
                else:
                    sent[packed] = key
                rows.append([bucket, key, owns[order[at]], start, 0 if packed else count, packed])
            if len(sent) > _REMEMBERED:
                sent.clear()
            for at in range(0, len(rows), 50_000):
                columns = zip(*rows[at : at + 50_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def _buckets(batches) -> Iterator[tuple[list[tuple], bool]]:
    """Rows of each bucket; one that is too large for memory comes in parts, marked False."""
    rows: list[tuple] = []
    whole = True
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and row[0] != rows[-1][0]:
                yield rows, whole
                rows, whole = [], True
            elif len(rows) == _BUCKET_ROWS:
                whole = False
                yield rows, whole
                rows = []
            rows.append(row)
    if rows:
        yield rows, whole


def windows_of(packed: bytes, words: int) -> list[bytes]:
    """Every window of a packed string."""
    at = list(accumulate(map(len, _CODED_WORD.findall(packed)), initial=0))
    return [packed[a:b] for a, b in zip(at, at[words:])]


def _compare(words: int):
    """Task that sorts the windows of each bucket; returns those that an earlier document holds.

    Windows of a bucket too large for memory are returned one by one with
    their string, to be compared by Spark.
    """
    names = "key", "own", "start", "windows", "packed"
    kinds = pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()

    def repeats(rows: list[tuple]) -> Iterator[tuple]:
        windows = [(w, row[1], i, at) for i, row in enumerate(rows) for at, w in enumerate(windows_of(row[5], words))]
        windows.sort()
        first, found = (None, 0), []
        for window, key, i, at in windows:
            if window != first[0]:
                first = window, key
            elif first[1] < key:
                found.append((i, at))
        found.sort()
        begin = 0
        for n in range(1, len(found) + 1):
            if n == len(found) or found[n] != (found[n - 1][0], found[n - 1][1] + 1):
                _, key, own, start, _, _ = rows[found[begin][0]]
                yield key, own, start + found[begin][1], n - begin, None
                begin = n

    def run(batches):
        out: list[tuple] = []
        for rows, whole in _buckets(batches):
            out += [row[1:] for row in rows if row[5] is None]
            rows = [row for row in rows if row[5] is not None]
            if not whole:
                out += [(key, own, start + i, 1, w) for _, key, own, start, _, p in rows for i, w in enumerate(windows_of(p, words))]
            elif len(rows) > 1 and rows[0][1] != rows[-1][1]:
                out += repeats(rows)
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return run


def compare_strings(sent: DataFrame, words: int) -> DataFrame:
    """(key, own, start, windows): runs of windows that a smaller key holds as well.

    ``sent`` holds packed strings (bucket, key, own, start, windows, packed);
    one without ``packed`` stands for ``windows`` windows known to be repeats.
    """
    dealt = sent.repartition("bucket").sortWithinPartitions("bucket", "key")
    # The strings take more disk than all that follows, and nothing reads them again.
    with shuffles_removed(sent.sparkSession):
        found = store(dealt.mapInArrow(_compare(words), "key bigint, own int, start int, windows int, packed binary"), "windows")
    single = found.where("packed is not null")
    first = single.groupBy("packed").agg(F.min("key").alias("first"))
    late = single.join(first, "packed").where("key > first")
    return found.where("packed is null").drop("packed").unionByName(late.select("key", "own", "start", "windows"))


def repeated_windows(rows: DataFrame, words: int) -> DataFrame:
    """(key, own, start, windows): runs of windows of ``rows`` (key, own, body) that a smaller key holds as well."""
    schema = "bucket bigint, key bigint, own int, start int, windows int, packed binary"
    codes = frequent_words(rows.select("body"))
    return compare_strings(rows.where("key is not null and body is not null").mapInArrow(_send(words, codes), schema), words)


def merged_stretches(runs: list[dict], words: int) -> list[dict]:
    """Stretches of words that runs of windows cover, in order and apart."""
    out: list[dict] = []
    for run in sorted(runs, key=lambda run: run["start"]):
        stop = run["start"] + run["windows"] + words - 1
        if out and run["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"start": run["start"], "stop": stop})
    return out


def remove_repeated_windows(texts: DataFrame, words: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed`` to every row of ``texts``.

    A word goes if it lies in a window of ``words`` words that also starts in
    a text with a smaller ``key`` (a whole number); what stands elsewhere in
    the same text, or in one of equal key, is no repeat.  Windows are judged
    on the texts as given.  ``kept_text`` holds the other words, joined by
    single spaces; it is empty for a null or empty text.  Rows without a key
    stay whole and count for no other row.  Columns that have an added name
    are replaced.
    """
    # Only texts that share a key need a second mark to tell them apart.
    marks = texts.groupBy(key).agg(F.min(F.hash(text)).alias("low"), F.max(F.hash(text)).alias("high"))
    own = F.lit(0) if marks.where("low < high").isEmpty() else F.hash(text)
    rows = texts.select(F.col(key).cast("bigint").alias("key"), own.alias("own"), F.col(text).alias("body"))
    runs = repeated_windows(rows, words).groupBy(F.col("key").alias("_key"), F.col("own").alias("_own"))
    runs = runs.agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    added = [("_gone", "array<struct<start:int,stop:int>>", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]
    merge = lambda: lambda found: [[merged_stretches(r, words) for r in found]]
    # Stored, so that its size decides how the texts meet it: few stretches are no reason to shuffle all texts.
    found = store(with_python_columns(runs, ["runs"], added, merge).drop("runs"), "stretches")
    base = texts.drop("kept_text", "n_words", "n_removed")
    joined = base.join(found, (base[key] == F.col("_key")) & (own == F.col("_own")), "left")

    def start():
        def rest(body: str | None, gone: list[dict] | None) -> tuple[str, int, int]:
            parts = split_words(body)
            ends = [0, *(g["stop"] for g in gone or [])]
            left = [parts[a:b] for a, b in zip(ends, [*(g["start"] for g in gone or []), len(parts)])]
            left = list(chain.from_iterable(left))
            return b" ".join(left).decode(), len(parts), len(parts) - len(left)

        return lambda bodies, found: list(zip(*map(rest, bodies, found)))

    added = [("kept_text", "string", pa.string()), ("n_words", "bigint", pa.int64()), ("n_removed", "bigint", pa.int64())]
    return with_python_columns(joined, [text, "_gone"], added, start).drop("_key", "_own", "_gone")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many an earlier document holds in 13 or more in a row, and a digest of the rest."""
    cleaned = remove_repeated_windows(read_table(spark, root, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
