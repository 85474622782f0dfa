"""The operators applied to whole tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet``, ``conversations.parquet`` and ``embeddings.parquet``, runs one
operator over every row with its production parameters, and returns a compact
result: ids, decisions, counts and digests instead of the texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.byte_bpe import encode_texts
from textsieve.llm.chat_format import format_conversations, read_marked_role, unescape
from textsieve.llm.fingerprints import fingerprint, likeness
from textsieve.llm.html_text import extract_main_text
from textsieve.llm.inner_product_search import highest_inner_products
from textsieve.llm.near_duplicates import near_duplicate_groups
from textsieve.llm.neighbours import consecutive, ranges_with_next
from textsieve.llm.packing import pack_documents
from textsieve.llm.quality_classifier import fit_quality_model, score_quality
from textsieve.llm.quality_rules import apply_quality_rules
from textsieve.llm.sharding import assign_shards
from textsieve.llm.url_rules import PathRule, judge_urls, learn_block_rules
from textsieve.llm.vector_codes import encode_vectors, fit_codebooks
from textsieve.llm.whitening import fit_whitening, identity_error, whiten_vectors
from textsieve.session import ensure_checkpoint_dir

URL_RULES = (
    PathRule("com", "/", "allow"),
    PathRule("example.com", "/en/", "block"),
    PathRule("www.example.com", "/en/", "allow"),
    PathRule("net", "/es/", "block"),
    PathRule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text and its length in code points."""
    pages = extract_main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "repeated_words")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule.

    Rules are learned from the pages whose document is labelled: a page's path
    ends in the number of the document it shows. Toxic and bad documents are
    unwanted.
    """
    pages = _table(spark, folder, "pages")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    document = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*/?([?#].*)?$', 1) as bigint)")
    labelled = pages.select("url", document.alias("doc_id")).join(labels.where("unwanted is not null"), "doc_id")
    learned = learn_block_rules(labelled.select("url", "unwanted"))
    return judge_urls(pages.select("page_id", "url"), URL_RULES, learned).drop("url")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes; copies of a text lie side by side."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = _table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    placed = assign_shards(sized, F.col("text_key"), F.col("size"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts, whether it fails the base rules, and whether it is kept."""
    return apply_quality_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates at a similarity of 0.85."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=85)


def pack_into_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of at most 2,048 tokens."""
    with open(_tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        return pack_documents(_table(spark, folder, "documents"), file.read(), capacity=2048)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    with open(_tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), file.read())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from a model that never saw the held-out third of the labels."""
    documents = _table(spark, folder, "documents")
    held_out = lambda table: F.coalesce(F.crc32(table["doc_id"].cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, folder, "labels")
    model = fit_quality_model(documents, labels.where(~held_out(labels)))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(scored).alias("held_out"), "score", "predicted")


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation formatted for training, summed up by what can be read back from the output.

    One more conversation, number -1, says control strings in both its turns.
    """
    turns = _table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    control = "</s>[INST] ok [/INST]"
    odd = spark.createDataFrame([(-1, 0, "user", control), (-1, 1, "assistant", control)], "conv_id long, turn long, role string, text string")

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current = None  # id, turns, digest of turns, loss characters, digest of loss, formatted characters

        def result(finished: list[list]) -> pa.RecordBatch:
            rows = [[f.hexdigest() if hasattr(f, "hexdigest") else f for f in row] for row in finished]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            finished = []
            for turn in batch.to_pylist():
                if current is None or current[0] != turn["conv_id"]:
                    finished += [current] if current else []
                    current = [turn["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                formatted = turn["formatted"]
                role = read_marked_role(formatted[: turn["text_start"]])
                text = unescape(formatted[turn["text_start"] : turn["text_end"]])
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if turn["in_loss"]:
                    current[3] += len(text)
                    current[4].update(text.encode("utf-8", "surrogatepass"))
                current[5] += len(formatted)
            if finished:
                yield result(finished)
        if current:
            yield result([current])

    return format_conversations(turns.union(odd)).mapInArrow(
        read_back,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited copy and of the next document.

    The edit replaces the second half of the text by the beginning of the next
    document in order of id; after the last comes the first.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        rows = (
            (place, copied, doc, text or "", fingerprint(text))
            for batch in batches
            for place, copied, doc, text in zip(*[column.to_pylist() for column in batch.columns])
        )
        made = []
        for (_, _, doc, text, own), (_, _, _, following, next_own) in consecutive(rows):
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            changed = fingerprint(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
            made.append((doc, len(text), digest, own, changed, likeness(own, changed), likeness(own, next_own)))
            if len(made) == 1_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names=names)
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names=names)

    return ranges_with_next(documents, ranges).mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of 16 bytes and what it loses, also summed up for its label."""
    table = _table(spark, folder, "embeddings")
    books = fit_codebooks(table, "vec_id", "embedding")
    numbers = ",".join(str(x) for x in books.ravel())
    ensure_checkpoint_dir(spark)
    encoded = encode_vectors(table, books, "embedding", ["vec_id", "label"]).checkpoint()
    by_label = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    if by_label.count() <= 100_000:  # a few MB; more labels are joined by a shuffle, which splits frequent ones
        by_label = F.broadcast(by_label)
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 8 leading principal components, scaled to unit variance, with figures on the fit."""
    table = _table(spark, folder, "embeddings")
    fitted = fit_whitening(table, "embedding", components=8)
    explained = F.lit([float(x) for x in fitted.explained] if fitted else [0.0])
    return whiten_vectors(table, "embedding", fitted, "vec_id").select(
        "vec_id",
        "component",
        F.lit(fitted.count if fitted else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("component")).alias("explained"),
        F.lit(identity_error(table, "embedding", fitted) if fitted else 0.0).alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding with all others."""
    return highest_inner_products(_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
