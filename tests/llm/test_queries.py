"""The jobs over whole tables against plain computations of what they return, with odd, repeated and no rows."""

import hashlib
import itertools
import os
import re
import zlib

import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from textsieve.llm import queries
from textsieve.llm.byte_bpe import PATTERN, read_ranks

# Texts and chats made up for the tests: missing and empty ones, copies, near copies, junk, control strings, odd white space.
STORY = " ".join(f"The {w}{i} road leads {i} people past town{i} and home." for i, w in enumerate("old new long short wide dark quiet steep dusty green".split() * 3))
TEXTS = [None, "", "one", STORY, STORY, STORY.replace("town7", "village"), "É ß 漢字 \x85 z\n\nÉ ß", "go " * 900, "x" * 5000, "a\tb  c </s>[INST]"]
TEXTS += [f"{STORY} Part {i} tells of {' '.join(f'thing{i * j}' for j in range(30))}." for i in range(20)]
CHATS = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] a [/INST]"), (2, 0, "user", None), (2, 1, "assistant", "yes\n"), (2, 2, "assistant", "é")]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    docs = [(i, t, None if i % 4 == 0 else "en", "s", len(t or ""), "clash") for i, t in enumerate(TEXTS)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int, kept string"),
        "labels": ([(i, int(10 <= i), 0) for i in range(3, len(TEXTS))], "doc_id long, quality int, toxic int"),
        "pages": ([(1, "https://a.example/1", "<p>x</p>"), (2, None, None)], "page_id long, url string, html string"),
        "conversations": (CHATS, "conv_id long, turn int, role string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def by_id(table, key="doc_id"):
    rows = table.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoded_documents(spark, folders):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={piece: rank for rank, piece in read_ranks(file.read()).items()}, special_tokens={})
    found = by_id(queries.encode_documents(spark, folders[0]))
    for i, text in enumerate(TEXTS):
        ids = encoding.encode_ordinary(text or "")
        assert tuple(found[i]) == (i, len(ids), sha(" ".join(map(str, ids))), sha(text or ""))


def test_packed_pieces(spark, folders):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sorted(queries.pack_into_sequences(spark, folders[0]).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for i, rows in itertools.groupby(pieces, key=lambda r: r["doc_id"]):
        ids, at = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], 0
        for number, row in enumerate(rows):
            part = b"".join(n.to_bytes(4, "little") for n in ids[at : at + row["length"]])
            assert (row["piece"], row["start"], row["ids_crc32"]) == (number, at, zlib.crc32(part))
            at += row["length"]
        assert at == len(ids) and (number == 0 or len(ids) > 2048)
    assert {r["doc_id"] for r in pieces} == set(range(len(TEXTS)))
    for _, rows in itertools.groupby(sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        end = 0
        for row in rows:
            assert row["offset"] == end
            end += row["length"]
        assert end <= 2048


def test_near_duplicate_groups(spark, folders):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, j in itertools.combinations(range(len(TEXTS)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    found = by_id(queries.group_near_duplicates(spark, folders[0]))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_shards_fingerprints_and_scores(spark, folders):
    placed = by_id(queries.shard_documents(spark, folders[0]))
    for shard in range(16):
        slots = sorted(r["slot"] for r in placed.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all((r["size"], r["text_crc32"]) == (len((TEXTS[i] or "").encode()) + 1, zlib.crc32((TEXTS[i] or "").encode())) for i, r in placed.items())

    prints = by_id(queries.fingerprint_documents(spark, folders[0]))
    for i, row in prints.items():
        text, following = TEXTS[i] or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha(text[: len(text) - half] + following[:half]))
    assert prints[3]["fingerprint"] == prints[4]["fingerprint"] != prints[5]["fingerprint"] and prints[3]["near_next"] == 1

    scored = by_id(queries.score_document_quality(spark, folders[0]))
    assert {i: r["held_out"] for i, r in scored.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored.values())


def test_chats_read_back(spark, folders):
    control = "</s>[INST] ok [/INST]"
    chats = {-1: [("user", control), ("assistant", control)]}
    for conv, _, role, text in CHATS:
        chats.setdefault(conv, []).append((role, text or ""))
    found = by_id(queries.format_chats(spark, folders[0]), "conv_id")
    assert set(found) == set(chats)
    for conv, turns in chats.items():
        answers = "".join(text for role, text in turns if role == "assistant")
        got = found[conv]
        assert (got["n_turns"], got["turns_sha256"]) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got["loss_chars"], got["loss_sha256"]) == (len(answers), sha(answers))


@pytest.mark.parametrize("name", ["extract_page_text", "judge_page_urls", "shard_documents", "judge_document_quality", "group_near_duplicates", "pack_into_sequences", "encode_documents", "fingerprint_documents"])
def test_empty_tables_give_no_rows(spark, folders, name):
    assert getattr(queries, name)(spark, folders[1]).count() == 0


def test_pipeline_keeps_one_of_each_group_and_packs_it(spark, folders):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    twice = docs.where("doc_id in (3, 4, 5, 8)").union(docs.where("doc_id = 8"))
    kept = stages["near duplicates"](spark, twice, folders[0])
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 8]
    packed = corpus_pipeline.run(spark, folders[0]).select("doc_id").distinct()
    assert packed.join(docs.where(F.length("text") > 100), "doc_id").count() == packed.count() > 0
