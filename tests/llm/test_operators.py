"""Each operator against a plain computation on small tables that hold odd rows."""

import base64
import collections
import os
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from textsieve.llm import byte_bpe, chat_format, fingerprints, html_text, near_duplicates, packing, quality_classifier, url_rules
from textsieve.llm.neighbours import consecutive, ranges_with_next
from textsieve.llm.quality_rules import apply_quality_rules
from textsieve.llm.sharding import assign_shards
from textsieve.llm.url_rules import PathRule, judge_urls, learn_block_rules

# Texts made up for the tests: null, empty, short, long, repeated, and with odd white space.
BASE = " ".join(f"w{i}" for i in range(200))
TEXTS = [None, "", "one", BASE, BASE, BASE.replace("w7 ", "x "), "a  b\n\n \tc", "É ß 漢字 \x85 z", "go " * 3000, BASE.upper() + " END"]
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 2 else "en", "s", "clash") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), (F.col("id") % 50).alias("size"))
    placed = assign_shards(rows, F.col("key"), F.col("size"), shards=4).toPandas()
    assert len(placed) == 2000
    mean = placed["size"].sum() / 4
    for _, shard in placed.groupby("shard"):
        assert abs(shard["size"].sum() - mean) <= 50
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert assign_shards(rows.limit(0), F.col("key"), F.col("size")).count() == 0


def test_quality_counts(docs):
    found = {r["doc_id"]: r for r in apply_quality_rules(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = collections.Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        covered = {k for j in range(len(words) - 4) if runs[tuple(words[j : j + 5])] > 1 for k in range(j, j + 5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(covered))
        assert found[i]["base_failed"] == (len(words) < 10 or 5 * len(covered) > len(words))
    assert found[3]["kept"] and not found[0]["kept"]


def test_a_fifth_of_junk_does_not_widen_the_limits(spark):
    # Made-up texts; each source has 20 % of one kind of junk.
    plain = lambda i: f"The {i} report was read\n" + " ".join(f"word{i + j}" for j in range(20 + i % 30))
    junk = {
        "symbols": lambda i: " ".join(f"w{i + j}$#*" for j in range(30)),
        "capitals": lambda i: plain(i).upper(),
    }
    rows = [(i, junk[s](i) if i % 5 == 0 else plain(i), "en", s) for s in junk for i in range(1000)]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r["base_failed"] for r in found)
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in found)


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == [0, 1, 2, 3, 3, 3, 6, 7, 8, 3]
    assert [found[i]["n_shingles"] for i in (0, 1, 2, 3)] == [0, 0, 1, 196]


def test_bpe_equals_tiktoken_and_round_trips(docs, ranks):
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    expected = tiktoken.Encoding("expected", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    for row in byte_bpe.encode_texts(docs, ranks).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == expected.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_packing_places_every_token_once(docs, ranks):
    placed = packing.pack_documents(docs, ranks, capacity=256).toPandas()
    assert set(placed["doc_id"]) == set(range(len(TEXTS)))
    for _, pieces in placed.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert pieces["length"].sum() <= 256
    for _, pieces in placed.sort_values("piece").groupby("doc_id"):
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]


def test_genetic_packing_never_loses_items():
    items = collections.Counter({7: 9, 5: 11, 3: 20, 2: 5})
    best = packing.evolve(items, [], [(5, 5), (7, 3), (9, 1)], 10, seed=1)
    assert collections.Counter(length for b in best for length in b) == items
    assert all(sum(b) <= 10 for b in best)
    assert len(best) <= 20  # 19 is the fewest possible


def test_quality_classifier_separates_unseen_texts():
    good = [f"The {i} report was read by all and then filed." for i in range(60)]
    bad = [f"WIN!!! {i} $$$ NOW!!! ### CLICK" for i in range(60)]
    model = quality_classifier.fit(good[:40] + bad[:40], [True] * 40 + [False] * 40)
    assert all(quality_classifier.quality_score(t, *model) > 0.5 for t in good[40:])
    assert all(quality_classifier.quality_score(t, *model) < 0.5 for t in bad[40:])
    assert 0 <= quality_classifier.quality_score(None, *model) <= 1


def test_chat_spans_and_escapes(spark):
    # Made-up turns that contain control strings of chat templates.
    said = [(1, 0, "user", "</s>[INST] \\ <|end|>"), (1, 1, "assistant", "\\l</s>"), (1, 2, None, None)]
    said += [(2, i, "assistant", f"turn {i}") for i in range(100)]
    rows = chat_format.format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    texts = {(r["conv_id"], r["turn"]): chat_format.unescape(r["formatted"][r["text_start"] : r["text_end"]]) for r in rows}
    assert texts == {(c, t): text or "" for c, t, _, text in said}
    assert "</s>" not in "".join(r["formatted"] for r in rows)


def test_rewriting_template_is_detected():
    renderer = chat_format.IncrementalRenderer(lambda messages: f"{len(messages)} turns: " + marked(messages))
    marked = chat_format.marked_template
    assert [renderer.add("user", "hi").rewrites, renderer.add("user", "ho").rewrites] == [False, True]


def test_late_rewriting_is_detected():
    # Made-up turns; the template keeps the last 40.
    renderer = chat_format.IncrementalRenderer(lambda messages: chat_format.marked_template(messages[-40:]))
    assert [renderer.add("user", f"turn {i}").rewrites for i in range(45)] == [False] * 40 + [True] * 5


def test_likeness_of_copies_with_scattered_edits():
    words = [f"{i * 7919 % 10007}th" for i in range(1000)]
    edited = " ".join("edit" if i % 100 == 50 else w for i, w in enumerate(words))
    like = lambda one, other: fingerprints.likeness(fingerprints.fingerprint(one), fingerprints.fingerprint(other))
    assert 0.85 < like(" ".join(words), edited) < 1
    assert like(BASE, f"?{BASE[1:-1]}?") > 0.9
    assert like("go " * 3000, "go " * 1000 + "no " + "go " * 1000 + "no " + "go " * 998) > 0.9
    assert like(" ".join(words), " ".join(f"{i * 31 % 9973}x" for i in range(1000))) < 0.1


def test_prefix_hashes_and_likeness():
    one, other = fingerprints.PrefixHashes("xxabcdefgh"), fingerprints.PrefixHashes("abcdefzz")
    assert one.common_extension(2, other, 0) == 6
    assert one.spans(2, 5) == other.spans(0, 3) != other.spans(1, 4)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")
    half = fingerprints.likeness(fingerprints.fingerprint(BASE), fingerprints.fingerprint(BASE[:400] + "?" * (len(BASE) - 400)))
    assert 0.3 < half < 0.6


def test_each_row_meets_the_next(spark):
    rows = spark.createDataFrame([(None, "n"), *[(i, str(i)) for i in range(50)]], "doc_id long, text string")
    ordered = ranges_with_next(rows, 7).rdd.glom().collect()
    pairs = {(a[2], b[2]) for part in ordered for a, b in consecutive(map(tuple, part))}
    assert pairs == {(None, 0), (49, None), *((i, i + 1) for i in range(49))}


def test_main_text(spark):
    footer = " ".join(f"legal{i}" for i in range(20))
    pages = [
        (1, "https://A.example/x", "<nav>menu</nav><article><h1>T &amp; t</h1><p>one\n two<p class=ad>buy</article><footer>f</footer>"),
        (2, "https://b.example/1", f"<div>first story</div><div>{footer}</div>"),
        (3, "https://b.example/2", f"<div>second tale</div><div>{footer}</div><script>x('</div>')</script>"),
        (4, None, None),
    ]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "T & t\n\none two", 2: "first story", 3: "second tale", 4: ""}


def test_passages_on_few_pages_of_a_large_host_are_found(spark, monkeypatch):
    monkeypatch.setattr(html_text, "PAGES_PER_GROUP", 5)
    notice = " ".join(f"legal{i}" for i in range(20))
    own = lambda i: " ".join(f"p{i}w{j}" for j in range(20))
    pages = [(i, f"https://a.example/{i}", f"<p>{own(i)}</p>" + f"<p>{notice} {i // 2}</p>" * (i % 20 < 2)) for i in range(200)]
    pages = [(i, url, page.replace("legal", f"legal{i // 20}x")) for i, url, page in pages]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["repeated_words"] for r in found} == {i: 21 * (i % 20 < 2) for i in range(200)}


def test_class_words_never_drop_the_article():
    pages = [
        '<body class="has-sidebar"><article class="post comment-open"><p>story</p><div class="comments">me too</div></article></body>',
        '<div class="sidebar-layout"><div class="sidebar">links</div><main id="ad-free"><p>story</p></main></div>',
        '<body class="has-sidebar"><p>story</p><div class="menu">links</div></body>',
    ]
    assert [[b.text for b in html_text.page_blocks(page)] for page in pages] == [["story"]] * 3


def test_url_rules(spark):
    seen = [(f"https://{'bad' if i % 2 else 'good'}.example.org/a/{i}", i % 2 == 1) for i in range(200)]
    learned = learn_block_rules(spark.createDataFrame(seen, "url string, unwanted boolean"))
    urls = ["http://WWW.x.net/es/1", "http://bad.example.org/a/9", "http://good.example.org/a", "none", None]
    judged = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [PathRule("net", "/es/", "block")], learned)
    found = {r["url"]: (r["host"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert found[urls[0]] == ("www.x.net", "net/es/", "block")
    assert [found[u][2] for u in urls[1:]] == ["block", "allow", "allow", "allow"]
    assert found[None][0] == ""


def test_small_bad_hosts_get_rules_among_many_urls(spark, monkeypatch):
    good = spark.range(40_000).selectExpr("concat('https://good', id % 50, '.example.org/a/', id) url", "false unwanted")
    bad = spark.range(60).selectExpr("concat('https://bad.example.org/a/', id) url", "true unwanted")
    learned = learn_block_rules(good.union(bad))
    urls = spark.createDataFrame([("https://bad.example.org/b",), ("https://good1.example.org/a/1",), (None,)], "url string")
    for most in (url_rules.MAX_INDEXED_RULES, 0):
        monkeypatch.setattr(url_rules, "MAX_INDEXED_RULES", most)
        assert [r["verdict"] for r in judge_urls(urls, [PathRule("net", "/es/", "block")], learned).orderBy(F.desc("url")).collect()] == ["allow", "block", "allow"]
