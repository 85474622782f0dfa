"""Learned URL rules against counting all token combinations, on deep paths, and deciding pages."""

import itertools
import random

from pyspark.sql import functions as F

from textsieve.llm.url_rules import PathRule, host_of, judge_urls, learn_block_rules, path_of, url_tokens


def test_rules_equal_plain_counting(spark):
    # Made-up URLs whose labels depend on host and folder.
    dice = random.Random(4)
    rows = []
    for i in range(400):
        host, folders = dice.choice(["a", "b", "c"]), dice.sample(["x", "y", "z"], dice.randrange(3))
        rows.append((f"https://{host}.example/{'/'.join(folders)}/{i}", dice.random() < (0.9 if host == "a" or "z" in folders else 0.2)))
    table = spark.createDataFrame(rows, "url string, unwanted boolean")
    tokens = table.select(url_tokens(host_of(F.col("url")), path_of(F.col("url"))), "unwanted").collect()
    counts = {}
    for found, unwanted in tokens:
        for n in range(1, len(found) + 1):
            for some in itertools.combinations(sorted(found), n):
                total, bad = counts.get(some, (0, 0))
                counts[some] = (total + 1, bad + unwanted)
    sure = {s: bad / total for s, (total, bad) in counts.items() if bad >= 25 and bad / total >= 0.6}
    # A longer rule is kept only if no token can be left out without losing confidence.
    kept = {s for s, c in sure.items() if all(sure.get(s[:i] + s[i + 1 :], 0) < c for i in range(len(s)))}
    learned = {tuple(r["tokens"]): r["confidence"] for r in learn_block_rules(table).collect()}
    assert set(learned) == kept and len(kept) > 3
    assert all(abs(learned[s] - sure[s]) < 1e-9 for s in kept)


def test_deep_paths_end_and_block_their_pages(spark):
    deep = "/".join(f"f{i}" for i in range(40))
    nested = ["/".join(f"g{j}" for j in range(i % 30 + 1)) for i in range(900)]
    rows = [(f"https://deep.example.org/{deep}/{i}", True) for i in range(30)]
    rows += [(f"https://nested.example.org/{path}/{i}", True) for i, path in enumerate(nested)]
    rows += [(f"https://fine{i % 7}.example.org/{i}", False) for i in range(3000)]
    learned = learn_block_rules(spark.createDataFrame(rows, "url string, unwanted boolean"))
    urls = [(1, "https://deep.example.org/other", 1), (2, "https://fine3.example.org/5", 2), (3, "https://x.net\n/", 3)]
    pages = spark.createDataFrame(urls, "page_id int, url string, given int")
    judged = judge_urls(pages, [PathRule("net", "/", "block")], learned).orderBy("page_id").collect()
    assert [(r["given"], r["verdict"], r["rule"]) for r in judged] == [(1, "block", None), (2, "allow", None), (3, "allow", None)]
    assert judge_urls(pages.limit(0), [], learned).count() == 0
    assert learn_block_rules(spark.createDataFrame([], "url string, unwanted boolean")).count() == 0
