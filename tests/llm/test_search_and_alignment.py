"""Word windows, lexical search and token alignment against plain versions of the same rules.

All texts here are invented.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from firegrid.llm import lexical_search, substring_dedup
from firegrid.llm.sentencepiece_codec import read_model

WORDS = "The river STONE light, cloud. Garden über naïve don't 2024 tree's — water 漢字 mill; road\nof\tand a".split(" ")
PASSAGE = " ".join(f"w{i}" for i in range(30))
ODD = [None, "", " ", "\n", "a", "a  b", "tab\there \n\nend ", "<|endoftext|> in side <s>", "日本語、テキスト。" * 30, "x▁y", "same " * 40, "same " * 40]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 300))) for _ in range(25)]
    shared = [f"{made[i]} {PASSAGE[:80 + 3 * i]} {made[i + 1]}" for i in range(8)]
    return ODD + made + shared + made[:3]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # A column named like a result is replaced, any other stays.
    rows = [(i, t, "old", "stays") for i, t in enumerate(texts)]
    rows += [(None, PASSAGE, "old", "stays"), (3, PASSAGE, "old", "stays")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, runs string").repartition(3).cache()


def without_windows(rows: list[tuple], size: int) -> Counter:
    """(key, kept text, removed) of each row, by comparing all windows."""
    first: dict = {}
    split = [(key, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text in rows]
    for key, words in split:
        for i in range(len(words) - size + 1):
            if key is not None:
                window = tuple(words[i : i + size])
                first[window] = min(key, first.get(window, key))
    out = Counter()
    for key, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if key is not None and first[tuple(words[i : i + size])] < key:
                gone.update(range(i, i + size))
        out[key, " ".join(w for i, w in enumerate(words) if i not in gone), len(gone)] += 1
    return out


@pytest.mark.parametrize("bucket_rows", [100_000, 1])
def test_repeated_windows_go_exactly(documents, bucket_rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_BUCKET_ROWS", bucket_rows)
    found = substring_dedup.remove_repeated_windows(documents).collect()
    expected = without_windows([(r.doc_id, r.text) for r in documents.collect()], 13)
    assert Counter((r.doc_id, r.kept_text, r.n_removed) for r in found) == expected
    assert {r.runs for r in found} == {"stays"} and sum(r.n_removed for r in found) > 500


def test_packed_words_come_apart_again():
    words = [b"the", b"\xe6\xbc\xa2", b"x", b"the"]
    codes = {b"the": substring_dedup._CODES[40], b"x": substring_dedup._CODES[-1]}
    packed = b"".join(codes.get(w) or b" " + w for w in words)
    assert len(set(substring_dedup._CODES)) == len(substring_dedup._CODES)
    assert substring_dedup.windows_of(packed, 1) == [codes.get(w) or b" " + w for w in words]


def test_search_equals_scoring_every_document(spark, documents, texts):
    queries = [(1, "the RIVER of light"), (2, None), (3, "…"), (4, "absent"), (5, texts[15]), (6, "über"), (6, "漢字 water"), (7, "same")]
    found = lexical_search.search(documents, spark.createDataFrame(queries, "item_id bigint, text string"), k=4)
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    held = [(r.doc_id, Counter(term.findall((r.text or "").translate(lower)))) for r in documents.collect() if r.doc_id is not None]
    n, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    asked = defaultdict(set)
    for item, text in queries:
        asked[item].update(term.findall((text or "").translate(lower)))
    expected = []
    for item, wanted in asked.items():
        scores = []
        for key, counts in held:
            scale = 10 + 90 * sum(counts.values()) * n // length
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in wanted if t in counts}
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * scale)) for t, w in weights.items())
            scores += [(-score, key)] if score else []
        expected += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:4])]
    assert sorted(map(tuple, found.collect())) == expected


def test_search_of_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert lexical_search.search(documents, none).count() == 0
    assert lexical_search.search(documents.limit(0), none.union(spark.createDataFrame([(1, "a")], none.schema))).count() == 0
