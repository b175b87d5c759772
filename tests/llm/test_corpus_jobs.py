"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import html
import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from cardsentry.llm import bpe, decontaminate, exact_dedup, graph, html_text, jobs, language_id, licenses, near_dedup, toxicity, url_filter
from cardsentry.llm.tables import Workspace
from cardsentry.llm.token_counts import count_tokens
from conftest import assert_same_rows, duck_rows, spark_rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LONG = "word " * 60_000


def documents(spark, texts, **columns):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up rows: null, empty, repeated and very long texts, a null id, and columns named like results."""
    rows = [(1, None), (2, ""), (3, "same text of five words"), (4, "same  text of five words"), (4, "same text of five words"),
            (5, LONG), (6, "\U0001f600 \u00a0 \u0000 !"), (None, "no id"), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({
        c: F.lit("x") for c in ("id", "hash", "bucket", "count", "kept", "ids", "component", "benchmark_items", "lang", "toxic", "h")
    })


@pytest.mark.parametrize("run", [
    licenses.license_notices, exact_dedup.exact_duplicates, near_dedup.near_duplicates,
    lambda d: language_id.identify_languages(d, language_id.learn_languages(d)),
    lambda d: language_id.identify_languages(d, None),
    lambda d: decontaminate.with_benchmark_items(d, d.selectExpr("doc_id AS item_id", "text")),
    lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity(d, d.selectExpr("doc_id", "cast(null AS int) AS toxic"))),
], ids=["licenses", "exact", "near", "language", "no model", "benchmark", "toxicity"])
def test_odd_and_empty_tables_give_a_row_for_each_row(spark, odd_documents, run):
    assert run(odd_documents).count() == odd_documents.count()
    assert run(odd_documents.where("false")).count() == 0


def test_license_places_equal_a_word_by_word_search(spark, sf001):
    found = {r.doc_id: r for r in jobs.license_notices(spark, sf001).collect()}
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = sorted(i for i, _ in places)
        row = found[r.doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), at[0] if at else None, at[-1] if at else None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_license_notices_with_edits(spark):
    texts = ["Released under teh MIT licence.", "Apache Licence, Version 2.0", "Apache License, Version 1.1", "CC BY-ND", "x under the MIT\nLicense"]
    rows = licenses.license_notices(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(n.label, n.first_word, n.edits) for n in r.notices] for r in rows][1:] == [[("apache-2", 0, 1)], [], [], [("mit", 1, 0)]]
    assert not rows[0].notices  # three edits are one too many


@pytest.mark.parametrize("text, edits", [
    ("under the mpl license", []), ("under the mt license", []), ("under the smit license", []), ("under the mit license", [0]),
    ("under the mit licence", [1]), ("undr the mit licence", [2]), ("undr teh mit licence", []), ("unter the MIT licenses", [2]),
])
def test_edits_never_fall_on_the_name_of_a_license(text, edits):
    words = f" released {text.lower()} ".encode()
    assert [e for _, e in licenses._Search(licenses.NOTICES[0]).spans(words).values()] == edits


@pytest.mark.parametrize("hash_of", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)], ids=["whole hash", "colliding hash"])
def test_exact_duplicates_match_sql(spark, sf001, hash_of):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    found = exact_dedup.exact_duplicates(spark.read.parquet(f"{sf001}/documents.parquet"), hash_of)
    assert_same_rows(spark_rows(found), duck_rows(con, exact_dedup.EXACT_DUPLICATES_SQL))


def test_pages_give_their_article(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in jobs.extract_pages(spark, sf001).collect():
        blocks = re.split(r"</?(?:p|h1)>|<br>", re.search(r"(?s)<article>(.*)</article>", pages[r.page_id])[1])
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_main_text_without_an_article_element():
    page = "<body><div id=menu><a href=x>Home</a></div><div><h2>Title &amp; more</h2><p>A long first paragraph of text.<p>Two.</div><div class='comments'>I agree</div><form>Name</form>"
    assert html_text.main_text(page) == "Title & more\nA long first paragraph of text.\nTwo."
    assert [html_text.main_text(x) for x in ("", "<br>", "a\n b", "<![x<p>")][:3] == ["", "", "a b"]


@pytest.mark.parametrize("mark", ["<![foo]>", "<![ endif]-->", "<![endif]-->", "<![if !IE]>", "<![CDATA[x]]>", "<![1]>", "<![>", "<!x>"])
def test_text_goes_on_after_an_unknown_declaration(mark):
    assert html_text.main_text(f"<p>One {mark}two.</p><p>Three.</p>") == "One two.\nThree."
    assert html_text.main_text("<p>see <![1] note</p><p>Three.</p>") == "see\nThree."


POST = "<h2 id='related-work'>Related work</h2><p>A long first paragraph of text.</p><p>And a second one.</p>"
MENU = "<nav><a href=x>Home</a></nav><div class=sidebar><p>Latest</p></div>"


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'><main>{POST}</main>{MENU}</div>",
    f"<div class='content-sidebar-wrap'><article>{POST}</article>{MENU}</div>",
    f"<div class='sidebar-wrap'>{MENU}<div>{POST}</div></div>",
    f"<div class='site has-sidebar'>{MENU}<article>{POST}</article></div>",
    f"<article class='post has-comments'>{POST}<div id=comments><p>I agree</p></div></article>",
    f"<form action=x>{MENU}<div>{POST}</div><input name=q></form>",
    f"<form action=x>{MENU}<article>{POST}</article></form>",
    f"<main><article>{POST}</article><section class=related><article>Another post</article></section></main>",
    f"<article>{POST}</article><div id=comments><article class=comment>{'<p>I agree with all of this.</p>' * 20}</article></div>",
    f"<head><title>Title</title><body>{MENU}<div>{POST}</div>",
])
def test_names_of_an_element_around_the_article_do_not_drop_it(page):
    assert html_text.main_text(page) == "Related work\nA long first paragraph of text.\nAnd a second one."


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 5, 9, 9, 1, 2, 3, 4, 5, 6, 9, 7], "b": [9], "c": [], "d": [1, 2, 3, 4, 5, 6, 7]}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype="<u2").tobytes())
    rows = count_tokens(spark, f"file://{tmp_path}", separator=9, block_tokens=block).collect()
    found = sorted((os.path.basename(r.path), r.document, r.start, r.n_tokens) for r in rows)
    assert found == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 6), ("a", 3, 11, 1), ("b", 0, 0, 0), ("d", 0, 0, 7)]


def test_benchmark_passages_are_found_in_any_order(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(400)]
    item = random.sample(words, 40)
    text = random.choices(words, k=300)
    shuffled = text[:50] + item[20:] + text[50:90] + item[:20] + text[90:]
    half = text[:50] + item[:15] + text[50:]
    texts = [" ".join(text), " ".join(shuffled).upper(), " ".join(half), "!".join(["x", *item, "y"])]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "two words"), (9, None)], "item_id long, text string")
    rows = decontaminate.with_benchmark_items(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [r.benchmark_items for r in rows] == [[], [7], [], [7]]
    assert rows[1].benchmark_coverage == 1.0


def test_benchmark_passages_in_scripts_without_spaces(spark):
    items = ["小明有三个苹果，他又买了五个；现在一共有几个苹果？", "電車は午前九時に駅を出発しました。", "แมวสีดำนอนอยู่บนหลังคาบ้าน", "«un»…«deux»—trois“quatre”cinq"]
    texts = [f"前文很长。{i}后面还有别的句子。" for i in items[:3]] + ["Voici : un deux, trois quatre cinq.", "这里没有任何题目，只是一段普通的文字。"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.with_benchmark_items(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [r.benchmark_items for r in rows] == [[0], [1], [2], [3], []]


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(spark):
    random.seed(2)
    texts = ["", "   ", None, "a b", "A  b", "a b c"]
    for _ in range(12):  # groups of copies with single words replaced
        base = random.choices([f"w{i}" for i in range(500)], k=random.randint(30, 200))
        for _ in range(25):
            texts.append(" ".join(f"x{random.random()}" if random.random() < 0.02 else w for w in base))
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and sets[j] and 100 * both >= 75 * (len(one) + len(sets[j]) - both):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = near_dedup.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == component
    assert [r.kept for r in rows] == [i == c for i, c in enumerate(component)]


def test_components_of_a_long_path(spark):
    ids = list(range(60))
    random.seed(3)
    random.shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (100, 101), (101, 101)], "a long, b long")
    found = {r.id: r.component for r in graph.connected_components(links, Workspace(spark, "components")).collect()}
    assert found == {i: 0 for i in ids} | {100: 100, 101: 100}


def test_url_rules_and_reputation(spark):
    urls = ["http://a.net/x", "http://Example.NET/en/1?q", "http://m.example.com/de/2", "https://b.org/fr/", "http://notnet/x", None, "nothing", "http://a.net", "x://h/p#f?://"]
    rows = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert [(r.host, r.path) for r in rows][4:] == [("notnet", "/x"), ("", ""), ("", ""), ("a.net", ""), ("h", "/p")]
    outcomes = [("bad.one.com", True)] * 50 + [("good.one.com", False)] * 50 + [("new.one.com", None)]
    found = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert found["bad.one.com"].lower_bound > 0.5 > found["new.one.com"].lower_bound > found["good.one.com"].lower_bound


@pytest.mark.parametrize("times", [1, 10, 300])
def test_a_few_blocked_pages_leave_the_rest_of_a_host(spark, times):
    paths = ["de/1", "de/2", "en/1", "en/2", "en/3", "es/1", "fr/1"]
    urls = [f"http://{host}example.com/{p}" for host in ("", "m.") for p in paths] * times
    rows = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {(r.path[:4], r.verdict) for r in rows} == {("/de/", "block"), ("/en/", "allow"), ("/es/", "allow"), ("/fr/", "allow")}


def test_toxicity_on_held_out_documents(spark, sf001):
    found = jobs.toxic_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.95


def test_group_mentions_get_no_weight_from_counterfactuals():
    """Made-up features: 0 marks insults, 1 and 2 name two groups, and the first group is named in toxic texts more often."""
    own = [[0, 1]] * 40 + [[1]] * 20 + [[2]] * 60 + [[0]] * 10
    other = [[0, 2]] * 40 + [[2]] * 20 + [[1]] * 60 + [None] * 10
    toxic = np.array([1] * 40 + [0] * 20 + [0] * 60 + [1] * 10)
    lists = lambda rows: [None if r is None else np.array(r, dtype=np.int32) for r in rows]
    gap = lambda fairness: abs(np.subtract(*toxicity.fit(toxic, lists(own), lists(other), np.ones(130), 3, fairness=fairness)[0][1:]))
    assert gap(1.0) < 0.2 * gap(0.0)
    assert toxicity.counterfactual("the women and men") == "the men and women"


def test_bpe_equals_the_public_tokenizer_and_round_trips(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines())}
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    random.seed(4)
    letters = "ab 'sé\n\t\x1c\x85\xa0 漢字१٣²ⅷ…!!\u2003\u0301\u200d\U0001f600İß_0x\r"
    texts = [None, "", "a" * 900, " " * 900 + "x", "ab" * 400, "<|endoftext|>", "It's we'll", LONG]
    texts += ["".join(random.choices(letters, k=random.randint(1, 80))) for _ in range(500)]
    rows = bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert row.ids == encoding.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_few_long_texts_are_tokenized_at_a_time():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = ["some words " * 10_000] * 39 + [None]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "text": texts})
    parts = list(bpe._round_trip(ranks)(iter([batch])))
    assert max(p.num_rows for p in parts) < 10
    assert [t for p in parts for t in p["decoded"].to_pylist()] == [(t or "").encode() for t in texts]


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    assert found["accepted"].mean() > 0.99


def test_language_probabilities_sum_to_one(spark, sf001):
    model = language_id.learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    bits = np.uint64(language_id.BITS)
    histories = np.append((model.tables[3].grams >> bits)[::4999], np.array([0, 999 << 32 | 998], np.uint64))
    letters = np.arange(1 << language_id.BITS, dtype=np.uint64)
    for history in histories:
        assert np.allclose(np.exp(model.log_probabilities(history << bits | letters)).sum(axis=0, dtype=float), 1, atol=1e-4)


def test_languages_in_other_scripts_are_told_apart(spark):
    """Two made-up languages that share a script but no letter."""
    random.seed(6)
    letters = {"one": range(0x4E00, 0x4E80), "two": range(0x5000, 0x5080)}
    rows = [(i, "".join(chr(random.choice(letters[lang])) for _ in range(40)), lang) for i in range(300) for lang in ("one", "two")[i % 2 :][:1]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(documents, language_id.learn_languages(documents)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    kept = {r.doc_id: r for r in result.collect()}
    dropped = {r.doc_id for r in jobs.near_duplicates(spark, sf001).where("NOT kept").collect()}
    dropped |= {r.doc_id for r in jobs.benchmark_documents(spark, sf001).collect()}
    dropped |= {r.doc_id for r in jobs.exact_duplicates(spark, sf001).where("NOT kept").collect()}
    everything = {r.doc_id: r.text for r in raw.collect()}
    assert not dropped & set(kept)
    assert len(set(everything) - dropped - set(kept)) <= 0.01 * len(everything)
    assert all(r.decoded_sha256 == hashlib.sha256(everything[i].encode()).hexdigest() for i, r in kept.items())
