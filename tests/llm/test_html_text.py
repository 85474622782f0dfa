"""Page text: what markup and names drop, repeated passages against a plain search, and broken pages."""

import random
import time

import pytest

from textsieve.llm import html_text


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ('<article><div class="entry has-comments"><p>story</p></div></article>', ["story"]),
        ('<article><div class="post-content share-enabled">story</div></article>', ["story"]),
        ("<form><article>story</article></form>", ["story"]),
        ("<main><form><p>story</form></main>", ["story"]),
        ('<article><p>a long story</p><section id="related-work">more</section></article>', ["a long story", "more"]),
        ('<article><p>story</p><div class="related-posts">a much longer list</div></article>', ["story"]),
        ('<article>story</article><div class="comments-area"><article class="comment">a reply</article></div>', ["story"]),
        ("<article><p>story</p><form>name</form><div class=comments>much longer than the story</div></article>", ["story"]),
        ("<p>1 < 2 &amp; 3<br>4 &lt;b&gt;<script>'</p>'</script></p><!-- no --><nav>menu</nav>", ["1 < 2 & 3 4 <b>"]),
        ("", []),
        (None, []),
    ],
)
def test_blocks_beside_the_main_text_are_dropped(page, texts):
    assert [b.text for b in html_text.page_blocks(page)] == texts


@pytest.mark.parametrize("part", ["<a ", "<div>", "</span>", "<!", '<a "', "<a \"'", '<p class="x-comments">', "<div class='x-share'>", "&amp", "<"])
def test_broken_pages_take_linear_time(part):
    began = time.monotonic()
    html_text.page_blocks("<div>" * 20_000 + part * (1_000_000 // len(part)))
    assert time.monotonic() - began < 20


def test_repeated_passages_equal_a_plain_search(spark, monkeypatch):
    # Made-up pages without an article: a few passages are dealt over the pages of one host.
    monkeypatch.setattr(html_text, "PAGES_PER_GROUP", 7)
    monkeypatch.setattr(html_text, "GROUPS_PER_RANGE", 2)
    dice = random.Random(3)
    word = lambda: f"w{dice.randrange(5000)}"
    passages = [[word() for _ in range(n)] for n in (15, 16, 17, 30, 60)]
    pages = []
    for i in range(60):
        words = [word() for _ in range(dice.randrange(30))]
        for _ in range(dice.randrange(3)):
            words += dice.choice(passages) + [word() for _ in range(dice.randrange(20))]
        pages.append((i, f"https://{'big' if i < 55 else 'small'}.example/{i}", " ".join(words)))
    runs = {}
    for i, url, text in pages:
        words = text.split()
        for j in range(len(words) - 15):
            runs.setdefault((url[8:11], *words[j : j + 16]), set()).add(i)
    expected = {}
    for i, url, text in pages:
        words = text.split()
        covered = {k for j in range(len(words) - 15) if len(runs[(url[8:11], *words[j : j + 16])]) > 1 for k in range(j, j + 16)}
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in covered), len(covered))
    table = spark.createDataFrame([(i, u, f"<p>{t}</p>") for i, u, t in pages], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["repeated_words"]) for r in html_text.extract_main_text(table).collect()}
    assert found == expected
    assert sum(n for _, n in expected.values()) > 500
    assert html_text.extract_main_text(table.limit(0)).count() == 0
