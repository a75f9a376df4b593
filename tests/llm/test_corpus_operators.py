"""Corpus operators on small rows made for the tests, against plain versions of the same rules.

All texts, labels and vectors here are invented.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from firegrid.llm import embedding_dedup, fingerprints, html_extraction, line_dedup, packing, quality
from firegrid.llm import sentencepiece_codec, sharding, simhash_dedup, token_counts

WORDS = "river stone light, cloud. Garden über naïve don't 2024 tree's — water 漢字 mill; road".split()
ODD = [None, "", " ", "\n", "a", "a  b", "tab\there \n\nend ", "<|endoftext|> inside", "x" * 3000, "same text here now", "same text here now"]


def sentences(rng: random.Random, n: int) -> str:
    return ". ".join(" ".join(rng.choice(WORDS) for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + [sentences(rng, rng.randint(1, 60)) for _ in range(30)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "left as it is") for i, t in enumerate(texts)]
    # The columns named like results must not disturb the operators.
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(3).cache()


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_pieces_equal_sentencepiece_and_decode_back(documents, texts):
    import sentencepiece

    model = sentencepiece_codec.read_model(None, "piece_bpe_32k.model")
    judge = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = by_id(sentencepiece_codec.decode(sentencepiece_codec.encode(documents, model), model))
    for i, text in enumerate(texts):
        assert rows[i].token_ids == judge.encode(text or "")
        assert rows[i].same_as_sentencepiece and rows[i].decoded == (text or "")
        assert rows[i].n_tokens == "left as it is"


def test_unigram_model_is_rebuilt():
    """A unigram model written by hand: splits follow the scores, unknown characters fall back to bytes."""

    def message(number: int, value: bytes | int | float) -> bytes:
        import struct

        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        if isinstance(value, int):
            return bytes([*([number << 3] if number < 16 else [number << 3 & 127 | 128, number >> 4]), value])
        return bytes([number << 3 | 2, len(value)]) + value

    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    pieces += [("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.5, 1), ("ab", -3.0, 1), ("▁ab", -4.0, 1)]
    data = b"".join(message(1, message(1, p.encode()) + message(2, s) + message(3, k)) for p, s, k in pieces)
    data += message(2, message(3, 1) + message(35, 1)) + message(3, message(3, 1) + message(4, 0))
    import sentencepiece

    judge = sentencepiece.SentencePieceProcessor(model_proto=data)
    ours = sentencepiece_codec._encoder(data)(["ab a", "abba ab", "", "a z"])
    assert [ids.tolist() for ids, _ in ours] == judge.encode(["ab a", "abba ab", "", "a z"])


def test_token_counts_equal_the_library(documents, texts):
    from tokenizers import Tokenizer

    data = token_counts.read_model(None, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(data.decode())
    rows = by_id(token_counts.count_tokens(documents, data))
    assert [rows[i].n_tokens for i in range(len(texts))] == [
        len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts
    ]


def test_packing_places_every_id_once(documents, texts):
    from tokenizers import Tokenizer

    data = packing.read_model(None, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(data.decode())
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=48)
    prompted = documents.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'Say it:', null) as ask")
    pieces = packing.pack_texts(prompted, data, end_id=0, limits=limits, prompt="ask", pool=8).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ask = tokenizer.encode("Say it:", add_special_tokens=False).ids if i % 2 == 0 else []
        ids = ask + tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p.token_bytes for p in own) == np.array(ids, "<u4").tobytes()
        assert sum(p.n_loss for p in own) == len(ids) - len(ask)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        used = sequences.setdefault(p.sequence_id, [0, 0, 0])
        assert p.offset == used[0]
        sequences[p.sequence_id] = [used[0] + p.length, used[1] + 1, used[2] + p.n_loss]
    assert all(t <= 64 and s <= 4 and n <= 48 for t, s, n in sequences.values())


def test_best_fit_equals_a_plain_search():
    rng = random.Random(1)
    for _ in range(100):
        sizes, capacity = [rng.randint(1, 60) for _ in range(rng.randint(0, 50))], rng.randint(20, 90)
        rooms, wanted = [], [0] * len(sizes)
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            fitting = [(room, j) for j, room in enumerate(rooms) if room >= sizes[i]]
            if not fitting:
                rooms.append(max(capacity, sizes[i]))
            wanted[i] = min(fitting)[1] if fitting else len(rooms) - 1
            rooms[wanted[i]] -= sizes[i]
        assert sharding.best_fit_decreasing(sizes, capacity) == wanted


def test_shards_are_even_and_keep_equal_texts_together(documents, texts):
    rows = by_id(sharding.shard_texts(documents, shards=4, rows=3))
    loads, slots, homes = {}, {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (rows[i].size, rows[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
        loads[rows[i].shard] = loads.get(rows[i].shard, 0) + rows[i].size
        slots.setdefault(rows[i].shard, set()).add(rows[i].slot)
        homes.setdefault(text or "", set()).add(rows[i].shard)
    assert len(loads) == 4 and max(loads.values()) <= 1.2 * sum(loads.values()) / 4
    assert all(s == set(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_no_shard_of_fitting_groups_passes_the_capacity(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randint(1, 90) + str(i)) for i in range(1500)]
    dealt = sharding.shard_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), capacity=400, bundles=8).collect()
    loads = {}
    for r in dealt:
        loads[r.shard] = loads.get(r.shard, 0) + r.size
    assert len(dealt) == len(rows) and max(loads.values()) <= 400
    assert len(loads) <= 1.1 * sum(loads.values()) / 400


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div><{main}>
    <h1>Title {n} &amp; more</h1><p>First   <b>bold</b>&nbsp;part {n}<br>goes on<p>Second {n}</{main}>
    <div class="comments"><p>Nice!</p></div><div>Powered by us</div><footer>&copy; 2024</footer></body></html>"""
    rows = [(i, f"http://a.example/{i}", page.replace("{main}", "article").replace("{n}", str(i))) for i in range(8)]
    rows += [(i, f"http://b.example/{i}", page.replace("{main}", "div").replace("{n}", str(i))) for i in range(8, 16)]
    rows += [(16, None, None), (17, "not a url", ""), (18, "http://c.example", "plain < text <!-- open")]
    found = by_id(html_extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "page_id")
    for i in range(16):
        assert found[i].text == f"Title {i} & more\nFirst bold part {i} goes on\nSecond {i}"
    assert [found[i].text for i in (16, 17, 18)] == ["", "", "plain < text"]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_template_decides_on_pages_with_article_elements(spark):
    page = """<html><body><div class="story"><h1>Story {n}</h1><p>The text of story {n} stands in a plain element.</p></div>
    <article class="card">Read story {m} too</article></body></html>"""
    notes = """<html><body><article><p>Report {n} begins.</p><p class="hint">Sign up now</p><p><span>All rights reserved</span></p>
    <p class="advert">Buy {n}</p><p>Report {n} ends.</p></article></body></html>"""
    fill = lambda text, n: text.replace("{n}", str(n)).replace("{m}", str(n + 1))
    rows = [(n, f"http://a.example/{n}", fill(page, n)) for n in range(8)]
    rows += [(n, f"http://b.example/{n}", fill(notes, n)) for n in range(8, 16)] + [(16, "http://c.example", fill(page, 16))]
    found = by_id(html_extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "page_id")
    for n in [*range(8), 16]:
        assert found[n].text.startswith(f"Story {n}\nThe text of story {n} stands in a plain element.")
    assert [found[n].text for n in range(8, 16)] == [f"Report {n} begins.\nReport {n} ends." for n in range(8, 16)]


@pytest.mark.parametrize("main", ["article", "div"])
@pytest.mark.parametrize("name", ["post-template-default single", "has-sidebar", "no-sidebar", "content-with-sidebar", "search-form"])
def test_classes_of_what_encloses_the_article_do_not_drop_it(name, main):
    text = "The article goes on for a while and says what it has to say."
    inner = f'<{main}><h1 class="title">Title</h1><p>{text}</p></{main}><div class="sidebar">Links</div>'
    pages = [f'<html class="{name}"><body class="{name}">{inner}</body></html>']
    if main == "article" or name != "search-form":
        pages.append(f'<html><body><div class="{name}">{inner}</div></body></html>')
    assert [html_extraction.page_text(page, {}) for page in pages] == [f"Title\n{text}"] * len(pages)


def test_repeated_passages_go_and_the_first_stays(spark):
    rng = random.Random(5)
    unique = lambda n: "\n".join(" ".join(str(rng.random()) for _ in range(5)) for _ in range(n))
    shared = unique(12)
    rows = [(i, f"{unique(4)}\n{shared}\n{unique(4)}") for i in range(6)] + [(6, unique(9)), (7, None), (8, ""), (None, shared)]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    for key, text in rows[:-1]:
        # The shared lines are 60 words, so the whole passage goes from all texts but the first.
        assert found[key].text == (text.replace(shared + "\n", "") if text and 0 < key < 6 else text)
    assert found[None].text == shared and found[6].text == rows[6][1] and len(found[3].text) < 0.75 * len(rows[3][1])


def test_repeated_chunks_of_lines_go_from_shorter_passages(spark):
    rng = random.Random(5)
    unique = lambda n: "\n".join(" ".join(str(rng.random()) for _ in range(3)) for _ in range(n))
    shared = unique(12)
    rows = [(i, f"{unique(4)}\n{shared}\n{unique(4)}") for i in range(6)]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    seen = set()
    for key, text in rows:
        kept, at = "", 0
        for start, stop, _ in line_dedup.line_chunks(text):
            if (chunk := text[start:stop].rstrip()) in seen:
                kept, at = kept + text[at:start], stop
            seen.add(chunk)
        assert found[key].text == kept + text[at:]
    assert len(found[3].text) < 0.75 * len(rows[3][1])


def test_passages_of_fifty_words_go_wherever_sentences_end(spark):
    rng = random.Random(8)
    words = lambda n: [f"{rng.choice('aéß')}{rng.randint(0, 10**9)}" for _ in range(n)]
    rows, wanted = [], []
    for count in range(1, 6):
        passage = words(50)
        for i in range(count - 1):
            passage[(i + 1) * 50 // count] += "."
        for copy in range(3):
            before, after = words(rng.randint(1, 40)), words(rng.randint(1, 40))
            rows.append((len(rows), " ".join(before + passage + after)))
            wanted.append(" ".join(before + passage * (copy == 0) + after))
    near = words(49)
    short = [" ".join(words(5) + near + words(5)) for _ in range(2)]
    period = " ".join(words(7) * 20)
    rows += [(len(rows) + i, t) for i, t in enumerate([*short, period])]
    wanted += [*short, " ".join(period.split()[:50]) + " "]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [found[i].text for i in range(len(rows))] == wanted


def test_passages_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(12)
    words = lambda n: [f"{rng.choice('aéß')}{rng.randint(0, 10**6)}" for _ in range(n)]
    pool = words(400)
    texts = []
    for _ in range(40):
        at, size = rng.randint(0, 300), rng.randint(30, 100)
        texts.append(words(rng.randint(0, 30)) + pool[at : at + size] + words(rng.randint(0, 30)))
    texts += [texts[3], texts[3], texts[7][:49], [], pool]
    holders: dict[tuple, int] = {}
    expected = []
    for key, text in enumerate(texts):
        windows = [tuple(text[i : i + 50]) for i in range(len(text) - 49)]
        gone = {j for i, w in enumerate(windows) if holders.get(w, key) < key for j in range(i, i + 50)}
        holders |= {w: key for w in windows if w not in holders}
        expected.append([w for i, w in enumerate(text) if i not in gone])
    rows = [(i, " ".join(t), f"stays {i}") for i, t in enumerate(texts)]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string, gone0 string").repartition(3)))
    assert [found[i].text.split() for i in range(len(texts))] == expected
    assert all(found[i].gone0 == f"stays {i}" for i in range(len(texts)))


def test_covering_masks_miss_no_bits():
    rng = random.Random(2)
    for radius in (1, 3, 4):
        masks = simhash_dedup.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(500):
            bits = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(not mask & bits for mask in masks)


def test_simhash_groups_equal_brute_force(spark, texts):
    from xxhash import xxh64_intdigest

    near = [t + " extra" for t in texts if t and len(t) > 900]
    rows = list(enumerate(texts + near))
    found = by_id(simhash_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")))
    prints = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", lower)
        hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i].simhash % 2**64 for i, _ in rows] == prints
    assert [found[i].component_id for i, _ in rows] == group
    assert len(set(group)) < len(texts)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in (0.05, 0.15, 0.25)]
    vectors += [vectors[0]] * 5 + [vectors[1] * 3]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, float("inf")] * 12, [1.0] * 5]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(len(vectors) + i, v) for i, v in enumerate(odd)]
    found = by_id(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")), "vec_id")
    x = np.array([v for _, v in rows[: len(vectors)]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[n].min() for n in near])
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(x), len(rows)))


def test_grades_on_held_out_texts(spark):
    """Made-up ratings: shouted texts are poor, and one invented swear word makes a text toxic."""
    rng, rows, ratings = random.Random(6), [], []
    for i in range(900):
        text, grade = sentences(rng, rng.randint(2, 20)), 2
        if i % 5 == 0:
            text, grade = " ".join(f"{w.upper()}!!" for w in text.split()), 1
        elif i % 5 == 1:
            text, grade = text.replace("river", "grumblefitz", 2) + " grumblefitz", 0
        rows.append((i, text, grade))
        ratings.append((i, grade if i % 9 else None))
    texts = spark.createDataFrame([r[:2] for r in rows] + [(1000, None)], "doc_id bigint, text string")
    rated = spark.createDataFrame(ratings, "doc_id bigint, grade int").where("doc_id < 600")
    model = quality.fit_on_rated(texts, rated)
    assert (np.diff(model.thresholds) > 0).all()
    found = by_id(quality.grade_texts(texts, model))
    held = rows[600:]
    assert np.mean([found[i].selected == (grade == 2) for i, _, grade in held]) > 0.97
    assert found[1000].selected
    by_grade = [np.mean([found[i].expected_grade for i, _, g in held if g == k]) for k in range(3)]
    assert max(by_grade[:2]) < by_grade[2]


def test_samples_agree_as_often_as_the_weighted_jaccard():
    rng, pairs = random.Random(7), []
    for share in (0, 5, 10, 20, 30):
        common = [f"w{rng.randint(0, 10**6)}" for _ in range(share)] * 3
        pairs.append(tuple(" ".join(common + [f"{side}{i % 20}" for i in range(3 * (30 - share))]) for side in "ab"))
    for a, b in pairs:
        x, y = ({w: t.split().count(w) for w in t.split()} for t in (a, b))
        real = sum(min(x.get(w, 0), y.get(w, 0)) for w in x) / sum(max(x.get(w, 0), y.get(w, 0)) for w in x | y)
        prints = fingerprints.samples([a, b], 1024)
        assert abs(fingerprints.likeness(prints[:1], prints[1:])[0] - real) < 0.06


def test_fingerprints_of_edited_and_next_texts(documents, texts):
    rows = by_id(fingerprints.fingerprint_texts(documents))
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        cut = len(own) // 3
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_sha256 == hashlib.sha256((own[: len(own) - cut] + after[:cut]).encode()).hexdigest()
        assert (rows[i].near_next == 1) == (rows[i].fingerprint == rows[i - 1 if i else len(texts) - 1].fingerprint)


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    model = quality.fit_on_rated(documents, spark.createDataFrame([], "doc_id bigint, grade int"))
    results = [
        sentencepiece_codec.encode(documents, sentencepiece_codec.read_model(None, "piece_bpe_32k.model")),
        token_counts.count_tokens(documents, token_counts.read_model(None, "word_bpe_49k.json")),
        packing.pack_texts(documents, packing.read_model(None, "byte_bpe_50k.json"), end_id=0),
        sharding.shard_texts(documents),
        line_dedup.remove_repeated_lines(documents),
        simhash_dedup.near_duplicate_groups(documents),
        quality.grade_texts(documents, model),
        fingerprints.fingerprint_texts(documents),
        html_extraction.extract_text(spark.createDataFrame([], "url string, html string")),
        embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline_ends_in_sequences_of_kept_documents(spark, data_dir):
    import corpus_pipeline

    small = os.path.join(data_dir, "sf0.001")
    pieces = corpus_pipeline.run(spark, small)
    whole = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).toDF("doc_id", "a", "b")
    total = spark.read.parquet(f"{small}/documents.parquet").count()
    assert whole.where("a <> b").count() == 0 and 0.5 * total < whole.count() < total


def test_stray_quotes_and_compound_class_names_keep_the_article(spark):
    page = (
        '<body><article><p class="share-price">A price</p><section class="related-work"><p>Work</p></section>'
        '<div class="share">no</div><p class="x"">Hello</p></article><div class="cookie-banner">no</div></body>'
    )
    rows = spark.createDataFrame([("http://a/1", page, "s", "t")], "url string, html string, site string, template string")
    (row,) = html_extraction.extract_text(rows).collect()
    assert (row.text, row.site, row.template) == ("A price\nWork\nHello", "s", "t")


def test_very_long_words_count_like_the_library():
    from tokenizers import Tokenizer

    rng = random.Random(4)
    data = sentencepiece_codec.read_model(None, "word_bpe_49k.json")
    library, count = Tokenizer.from_str(data.decode()), token_counts._counter(data)
    characters = [chr(rng.choice([rng.randint(0x3041, 0x3096), rng.randint(0x4E00, 0x5200)])) for _ in range(500)]
    texts = ["".join(rng.choices(characters, k=200_000)), "".join(rng.choices("etaoinshr", k=20_000)), "a" * 5001, "ab" * 700 + " a b"]
    assert count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_likeness_of_texts_without_spaces():
    rng = random.Random(4)
    text = "".join(chr(rng.randint(0x4E00, 0x5200)) for _ in range(3000))
    edited = text[:2000] + "".join(chr(rng.randint(0x5300, 0x5700)) for _ in range(1000))
    mine, changed = fingerprints.samples([text, edited], 512)
    assert abs((mine == changed).mean() - 0.5) < 0.08


def test_one_far_out_key_leaves_the_others_spread(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text").union(spark.createDataFrame([(2**62, "far")]))
    cells = fingerprints.with_followers(rows, "doc_id", "text", cells=50).where("NOT borrowed").groupBy("cell").count().collect()
    assert len(cells) > 40 and max(r["count"] for r in cells) < 100


def test_compared_strings_leave_no_shuffle_on_disk(spark):
    from firegrid.llm.substring_dedup import compare_strings

    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    # Made up for the test: one string of three words in two documents.
    rows = [(1, key, 0, 0, 0, bytearray(b" a b c")) for key in (1, 2)]
    sent = spark.createDataFrame(rows, "bucket bigint, key bigint, own int, start int, windows int, packed binary")
    found = compare_strings(sent, 3)
    assert shuffled() <= before
    assert [tuple(row) for row in found.collect()] == [(2, 0, 0, 1)]
