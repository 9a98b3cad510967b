"""Operators for training data against plain versions of what they compute, on small made-up tables
with nulls, empty and repeated rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import language, quality, toxicity
from keelson.llm.ball_tree import largest_products
from keelson.llm.components import connected_components
from keelson.llm.html_text import main_text, with_main_text
from keelson.llm.mixing import mix, repeat
from keelson.llm.near_duplicates import near_duplicates, without_near_duplicates
from keelson.llm.packing import complete_bins, fewest, pack, tokenized
from keelson.llm.urls import Rule, judge
from keelson.llm.vantage_tree import nearest_products

DOCS = "doc_id long, text string, lang string, source string, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "one", "one", "a  b \n c", "x\n", "don't stop,  now", "naïve café 漢字", "word " * 9000]


def prose(rng, words, vocabulary):
    return " ".join(rng.choice(vocabulary) for _ in range(words))


def vocabulary(rng, letters, size=400):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(size)]


def documents(spark, texts, sources=("b",)):
    """Documents with a column named like one that operators add."""
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], "own") for i, t in enumerate(texts)], DOCS)


def sets_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    words = vocabulary(rng, "abcdefgh")
    texts = list(ODD)
    for _ in range(25):
        base = prose(rng, rng.randint(5, 200), words).split()
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[-1].upper(), texts[-1]]
    sets = [sets_of(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in near_duplicates(docs.union(docs.limit(0))).collect()}
    assert {i: found[i].component_id for i in found} == dict(enumerate(group))
    assert all(found[i].n_shingles == len(s) and found[i].kept == (group[i] == i) for i, s in enumerate(sets))
    without_id = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    left = without_near_duplicates(docs.union(docs).union(without_id))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(set(group))
    assert left.filter("doc_id is null").count() == 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_among_many_documents_with_a_short_template(spark):
    """Texts made up for the test: a template of 12 words and one more word are alike, with two more only copies are."""
    template = "one two three four five six seven eight nine ten eleven twelve"
    texts = [f"{template} x{i}" + f" y{i}" * (i % 2) for i in range(120)] + [f"{template} x7 y7"]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    first = min(found)
    assert found == {first + i: first + (0 if i % 2 == 0 and i < 120 else 7 if i == 120 else i) for i in range(121)}


def test_near_duplicates_among_documents_with_a_large_template(spark):
    rng = random.Random(7)
    words = vocabulary(rng, "abcdefgh", 5000)
    template, texts = prose(rng, 74, words), []
    for _ in range(400):  # two that share 75 of 95 shingles; with all others they share 70 of 100
        start = prose(rng, 5, words)
        texts += [f"{template} {start} {prose(rng, 10, words)}" for _ in range(2)]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(800)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (205, 200), (205, 203)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 203: 200, 205: 200}


def test_mix_meets_targets_and_clamps_small_sources(spark):
    rng = random.Random(1)
    sizes = {"a": 40, "b": 400, None: 400}
    rows = [(i, "w " * rng.randint(0, 60), None, s, "own") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix(docs, [5, 2, 1], 3)
    got = mixed.groupBy("source").agg(F.max("source_size").alias("size"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    got = {r.source: r for r in got.collect()}
    total = sum(r.size for r in got.values())
    rest = total - 3 * got["a"].size
    assert [got[s].target for s in ("a", "b", None)] == pytest.approx([3 * got["a"].size, rest * 2 / 3, rest / 3])
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in got.values())
    assert repeat(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert sorted(mixed.collect(), key=str) == sorted(mix(docs, [5, 2, 1], 3).collect(), key=str)
    assert mix(docs.limit(0), [1], 3).count() == 0


def test_packing_round_trip(spark):
    rng = random.Random(2)
    texts = ODD + [prose(rng, rng.randint(1, 300), vocabulary(rng, "etaoin")) for _ in range(150)]
    rows = pack(tokenized(documents(spark, texts), TOKENIZER, 64), 64).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 64
        ends[r.sequence_id] = r.offset + r.length
    assert len(ends) <= -(-sum(r.length for r in rows) // 64) * 1.02 + 1


def test_bins_are_close_to_the_bound():
    rng = np.random.default_rng(3)
    for most in (100, 60):
        counts = np.bincount(rng.integers(1, most, 500), minlength=101)
        packed = complete_bins(counts)
        used = sum(times * np.bincount(list(f), list(f.values()), 101) for f, times in packed)
        assert (used == counts).all() and sum(times for _, times in packed) <= fewest(counts) * 1.02 + 1
    assert complete_bins(np.zeros(11, np.int64)) == []


@pytest.mark.parametrize("search", [largest_products, nearest_products])
def test_search_against_brute_force(spark, search):
    rng = np.random.default_rng(4)
    points = np.round(rng.normal(size=(900, 6)) * 8)
    points[100:400] = points[100]  # ties and one very common vector
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    found = {}
    for r in search(vectors, vectors.filter("id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 900, 50):
        want = sorted(((i, float(points[query] @ p)) for i, p in enumerate(points) if i != query), key=lambda x: (-x[1], x[0]))[:10]
        hits += len({*want} & {*found[query]})
        assert search is nearest_products or found[query] == want
    assert hits >= 0.9 * 180
    assert search(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_search_broadcasts_no_queries(spark):
    """Repeated for every shard, even a few queries are too much for one process."""
    vectors = spark.range(600).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    found = largest_products(vectors, vectors.filter("id % 100 = 0"), 10)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_classifiers_on_held_out_texts():
    rng = random.Random(6)
    one, other = vocabulary(rng, "abcdefghi"), vocabulary(rng, "nopqrstuv")
    texts = [prose(rng, 60, one if i % 2 else other) for i in range(300)]
    found = language.identify(language.train(texts[:200], ["xx" if i % 2 else "yy" for i in range(200)]), pa.array(texts[200:] + [None, "12 !"]))
    assert [r["lang"] for r in found.to_pylist()] == ["yy", "xx"] * 50 + ["und", "und"]
    assert not any(r["rejected"] for r in found.to_pylist())

    insulted = [t + " zzyzxe" if i % 3 == 0 else t for i, t in enumerate(texts)]  # a made-up insult
    scores = toxicity.scores(toxicity.train(insulted[:200], [int(i % 3 == 0) for i in range(200)]), pa.array(insulted[200:] + [None, ""]))
    assert ((scores[:-2] >= 0.5) == [i % 3 == 0 for i in range(200, 300)]).all() and (scores[-2:] < 0.5).all()

    marked = [" ".join(w + "%%%" for w in t.split()) if i % 4 == 0 else t for i, t in enumerate(texts)]
    scores = quality.scores(quality.train(marked[:200], [int(i % 4 != 0) for i in range(200)]), pa.array(marked[200:] + [None, ""]))
    assert ((scores[:-2] >= 0.7) == [i % 4 != 0 for i in range(200, 300)]).all()
    for module in (toxicity, quality):  # nothing to learn from
        assert module.scores(module.train([], []), pa.array(["a", None])).tolist() == pytest.approx([0.5, 0.5])


def test_url_rules_and_reputation(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "shop", "/sale/")]
    urls = ["http://A.bad.org/x1?q=/", "https://bad.org/y", "http://notbad.org", "ftp://q.shop/sale/1", None, "no url"]
    urls += ["http://q.shop/other#a"] + ["http://q.shop/sale/2"] * 30
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    # Most labelled pages are bad here, so pages of which nothing is known are blocked too.
    found = [tuple(r)[2:] for r in judge(pages, rules).orderBy("page_id").collect()[:7]]
    assert found == [
        ("a.bad.org", "/x1", "bad.org/x", "block"), ("bad.org", "/y", "org/", "allow"), ("notbad.org", "", None, "allow"),
        ("q.shop", "/sale/1", "shop/sale/", "block"), ("", "", None, "block"), ("", "", None, "block"), ("q.shop", "/other", None, "block"),
    ]


def test_main_text(spark):
    page = """<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <main><header><h1>A &amp; B</h1></header><p>First <b>long</b>
    paragraph of the text.<p>Yes.</p><div class=ad>Buy</div><script>"</p>"</script></main><div id=comments><p>me too</p></div>
    <footer>&copy; us</footer>"""
    assert main_text(page) == "A & B\nFirst long paragraph of the text.\nYes."
    assert [main_text(x) for x in (None, "", "<![x>y", "plain &lt;text")] == ["", "", "y", "plain <text"]
    pages = spark.createDataFrame([(1, page, "own"), (2, None, "own")], "page_id long, html string, text string")
    assert [r.text for r in with_main_text(pages).orderBy("page_id").collect()] == [main_text(page), ""]


def test_main_text_inside_hinted_elements():
    text = "<p>" + "A sentence of the article. " * 9 + "</p>"
    kept = main_text(text)
    for wrapper in ('div class="content has-sidebar"', "div class=no-sidebar", "div class=widget", "form id=page"):
        for inner in (text, f"<article>{text}</article>"):
            page = f"<body><div class=menu><a href=x>Home</a></div><{wrapper}>{inner}</{wrapper.split()[0]}><div class=cookie-notice>We use cookies.</div>"
            assert main_text(page) == kept, wrapper
    comments = f"<div id=comments>{text * 5}</div>"
    teasers = "<div class=related><article>One more</article><article>Another</article></div>"
    assert main_text(f"<main>{text}{comments}</main>{teasers}") == main_text(f"<div>{text}</div>{comments}{teasers}") == kept


def test_main_text_keeps_regions_whole():
    lines = ["word " * 20 + str(i) for i in range(20)]
    lines[10] = "long " * 400 + "10"
    lines[3:8] = ["Yes.", "No.", "Why?", "So.", "Oh."]
    menu = "<div><ul>" + "<li><a href=x><b>Go</b></a></li>" * 12 + "</ul></div>"
    page = f"<body>{menu}<div>{''.join(f'<p>{line}</p>' for line in lines)}</div>{menu}"
    found = main_text(page).split("\n")
    assert [line for line in found if line != "Go"] == [" ".join(line.split()) for line in lines]
    assert found.count("Go") <= 4  # those next to the text
