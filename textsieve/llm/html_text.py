"""Main text of web pages, with repeated passages found by suffix order per host.

A page's markup tells much: menus, headers, footers, sidebars, notices,
adverts, forms and comments are recognised by their elements and by the words
in their classes, and an ``article`` or ``main`` element holds the main text.
What markup does not tell, repetition does. The words of a host's pages are
concatenated and their suffixes ordered; long runs that occur on several pages
are boilerplate unless they lie in a page's article, whose author may well
repeat a passage. Outside articles only the runs unique to a page are kept.

Pages of large hosts are dealt over groups. Each group orders its own suffixes.
To find what groups share, each first sends one short phrase for each of its
runs, chosen by the run's words alone, so that equal runs choose the same one;
neighbouring runs mostly choose the same, too. Only of runs whose phrase another
group has as well are hashes sent, and what other groups have too comes back and
counts as repeated.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of so many words count as repeated; a power of two.
RUN_WORDS = 16
PAGES_PER_GROUP = 500
# Runs of a host are compared in ranges of their hashes, each about as large as the runs of so many groups.
GROUPS_PER_RANGE = 8
HASH_BITS = 56
MAX_BROADCAST_HOSTS = 100_000

# No part looks further than the next "<" or quote, or else takes all that it has looked at, so time stays linear.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>?"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^<>])*+)>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("aside button datalist dialog footer head iframe menu nav object select svg".split())
# Words in a class, id or role that mark something beside the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice pagination popup promo promotion related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only say how such a thing is laid out or what it lists, and words of names that say what a page has or allows.
LAYOUT_WORDS = frozenset(
    "area articles bar bottom box container form left links list posts right section stories thread top wrap wrapper".split()
)
STATE_WORDS = frozenset("closed disabled enabled has no off on open with without".split())


class Block(NamedTuple):
    in_article: bool
    text: str


class _Place(NamedTuple):
    """Where in the page's tree a piece of text stands."""

    beside: bool = False  # in an element that never holds main text
    article: int = 0  # number of the outermost article or main element, 0 outside
    mark: int = -1  # the innermost marked element


@dataclass
class _Mark:
    """An element whose name or kind suggests that it stands beside the main text."""

    place: _Place
    certain: bool
    holds_article: bool = False
    size: int = 0  # characters in it


def _named_beside(attributes: str) -> bool | None:
    """Whether names say that an element stands beside the main text: True for certain, False for likely, None for no."""
    likely = None
    for name in " ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words.isdisjoint(ASIDE_WORDS) or not words.isdisjoint(STATE_WORDS):
            continue
        if words <= ASIDE_WORDS | LAYOUT_WORDS:
            return True
        if not words.isdisjoint(ASIDE_WORDS - {"related"}):  # "related-work" is a usual part of an article
            likely = False
    return likely


def page_blocks(page: str | None) -> list[Block]:
    """Blocks of visible text in page order, without what stands beside the main text.

    Character references are decoded and white space becomes single spaces.
    Unclosed and stray tags are tolerated; a null or empty page has no blocks.

    Forms, and elements whose class, id or role names something beside the main
    text, are dropped, but never if they hold an article or the main element.
    Forms, and names that only contain such a word among others, aren't dropped
    either if they hold most of their article's text, or of a page's without one.
    """
    blocks: list[tuple[_Place, str]] = []
    marks: list[_Mark] = []
    open_elements: list[tuple[str, _Place]] = []
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    at, page = 0, page or ""
    place = outside = _Place()

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((place, text))
        parts.clear()

    def close() -> str:
        name, _ = open_elements.pop()
        open_names[name] -= 1
        return name

    for found in _TOKEN.finditer(page):
        if not place.beside:
            parts.append(page[at : found.start()])
        at, name = found.end(), (found[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS and name not in ASIDE and not open_names[name] and "=" not in (found[4] or ""):
            continue
        if name in BLOCKS:
            end_block()
        if found[2]:
            while open_names[name] and close() != name:
                pass
        elif name not in VOID:
            if name in ("p", "li") and open_elements and open_elements[-1][0] == name:
                close()
            beside, article, mark = open_elements[-1][1] if open_elements else outside
            beside = beside or name in ASIDE or (name == "header" and not article)
            named = None if name in ("html", "body", "main") else _named_beside(found[4])
            if name == "main" or (name == "article" and not open_names["article"] and not named):
                article = article or found.end()
                if mark >= 0:
                    marks[mark].holds_article = True
            elif name == "form" or named is not None:
                marks.append(_Mark(_Place(beside, article, mark), bool(named)))
                mark = len(marks) - 1
            open_elements.append((name, _Place(beside, article, mark)))
            open_names[name] += 1
        now = open_elements[-1][1] if open_elements else outside
        if now != place:
            end_block()
            place = now
    if not place.beside:
        parts.append(page[at:])
    end_block()

    sizes: Counter[int] = Counter()
    for where, text in blocks:
        sizes[where.article] += len(text)
        if where.mark >= 0:
            marks[where.mark].size += len(text)
    for mark in reversed(marks):  # inner elements come after those around them
        if mark.place.mark >= 0:
            marks[mark.place.mark].size += mark.size
            marks[mark.place.mark].holds_article |= mark.holds_article
    kept = [True]  # the last is for no mark
    for number, mark in enumerate(marks):
        fits = mark.holds_article or (not mark.certain and 2 * mark.size > sizes[mark.place.article])
        kept.insert(number, fits and kept[mark.place.mark])
    return [Block(where.article > 0, text) for where, text in blocks if kept[where.mark]]


def run_hashes(streams: list[list[str]], length: int = RUN_WORDS) -> np.ndarray:
    """Hash of the run of ``length`` words from each word on, equal in every process.

    Each stream is followed by one more place; there, and where fewer words follow, it is 0.
    """
    numbers: dict[str, int] = {}
    flat = [i for s in streams for i in (*(numbers.setdefault(w, len(numbers)) for w in s), -1)]
    of_words = np.append(pd.util.hash_array(np.array(list(numbers), object), categorize=False), np.uint64(0)).astype(np.uint64)
    hashes, width = of_words[np.array(flat, np.int64)], 1
    while width < length:
        following = np.append(hashes[width:], np.zeros(min(width, len(hashes)), np.uint64))
        hashes = (hashes * np.uint64(0x9E3779B97F4A7C15) + following) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    hashes = hashes >> np.uint64(64 - HASH_BITS)
    left = np.concatenate([np.arange(len(s), -1, -1) for s in streams]) if streams else np.zeros(0)
    return np.where(left >= length, hashes, np.uint64(0))


def repeated_runs(streams: list[list[str]], length: int = RUN_WORDS, elsewhere: np.ndarray | None = None) -> list[np.ndarray]:
    """For each stream of words, which of them lie in a run of ``length`` words that another stream has too.

    Runs whose hashes are in ``elsewhere`` count as well.

    Orders all suffixes of the concatenated streams by their first ``length``
    words, doubling the number of words compared in each step.
    """
    numbers: dict[str, int] = {}
    sizes = [len(s) for s in streams]
    # Each stream ends with a number of its own, so that no run crosses streams.
    flat = [i for k, s in enumerate(streams) for i in (*(numbers.setdefault(w, len(numbers)) for w in s), -1 - k)]
    rank = np.unique(np.array(flat, np.int64), return_inverse=True)[1]
    stream = np.repeat(np.arange(len(streams)), np.array(sizes, np.int64) + 1)
    width = 1
    while width < length and len(rank):
        following = np.concatenate([rank[width:], np.zeros(min(width, len(rank)), rank.dtype)])[: len(rank)]
        rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)[1]
        width *= 2
    order = np.argsort(rank, kind="stable")
    heads = np.flatnonzero(np.diff(rank[order], prepend=-1))
    if len(heads):
        first, last = stream[order[heads]], stream[order[np.append(heads[1:], len(order)) - 1]]
        repeated = (first != last)[rank]
        if elsewhere is not None and len(elsewhere):
            repeated |= np.isin(run_hashes(streams, length), elsewhere)
        starts = np.flatnonzero(repeated)
        change = np.zeros(len(rank) + length + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        covered = np.cumsum(change)[: len(rank)] > 0
    else:
        covered = np.zeros(0, bool)
    ends = np.cumsum(np.array(sizes, np.int64) + 1)
    return [covered[end - n - 1 : end - 1] for end, n in zip(ends, sizes)]


def host_of(url: Column) -> Column:
    """Host between ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_hashes(streams: list[list[str]], length: int = RUN_WORDS) -> np.ndarray:
    """For the run of ``length`` words from each word on, the least hash of its phrases of half as many words; 0 where there is no run."""
    phrases, runs = run_hashes(streams, length // 2), run_hashes(streams, length)
    least, width, count = phrases, 1, length - length // 2 + 1
    while width < count:
        step = min(width, count - width)
        least = np.minimum(least, np.append(least[step:], np.zeros(min(step, len(least)), np.uint64)))
        width += step
    return np.where(runs > 0, least, np.uint64(0))


def _pack(hashes: np.ndarray) -> bytes:
    """Ascending hashes as differences, byte by byte, so that their leading zeros compress well."""
    return np.diff(hashes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replaces pages by the compressed blocks of their articles, or by all blocks if there is none."""
    for pages in batches:
        parsed = [page_blocks(page) for page in pages.pop("html")]
        pages["article"] = [any(b.in_article for b in blocks) for blocks in parsed]
        texts = ["\n".join(b.text for b in blocks if b.in_article or not a) for blocks, a in zip(parsed, pages["article"])]
        pages["blocks"] = [zstandard.compress(text.encode("utf-8", "surrogatepass")) for text in texts]
        yield pages


def _blocks(pages: pd.DataFrame) -> list[list[str]]:
    texts = [zstandard.decompress(packed).decode("utf-8", "surrogatepass") for packed in pages["blocks"]]
    return [text.split("\n") if text else [] for text in texts]


def _streams(pages: list[list[str]]) -> list[list[str]]:
    return [[w for block in blocks for w in block.split(" ")] for blocks in pages]


def _by_range(pages: pd.DataFrame, hashes: np.ndarray) -> pd.DataFrame:
    """A group's distinct hashes, dealt by range to where the host's groups meet."""
    found = []
    hashes = np.unique(hashes)
    hashes = hashes[hashes > 0]
    if len(hashes):
        ranges = -(-int(pages["groups"].iloc[0]) // GROUPS_PER_RANGE)
        bounds = np.array([(i << HASH_BITS) // ranges for i in range(ranges + 1)], np.uint64)
        host, group = pages["host"].iloc[0], pages["group"].iloc[0]
        parts = np.split(hashes, np.searchsorted(hashes, bounds[1:-1]))
        found = [(host, group, i, _pack(part)) for i, part in enumerate(parts) if len(part)]
    return pd.DataFrame(found, columns=["host", "group", "range", "hashes"])


def _group_phrases(pages: pd.DataFrame) -> pd.DataFrame:
    """The phrases that stand for the runs of one group of a large host's pages."""
    if not len(pages) or pages["groups"].iloc[0] == 1:
        return _by_range(pages, np.zeros(0, np.uint64))
    return _by_range(pages, phrase_hashes(_streams(_blocks(pages))))


def _group_runs(pages: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """The runs of such a group whose phrases other groups have too."""
    if not len(pages) or not len(shared):
        return _by_range(pages, np.zeros(0, np.uint64))
    streams = _streams(_blocks(pages))
    return _by_range(pages, run_hashes(streams)[np.isin(phrase_hashes(streams), _all_hashes(shared))])


def _all_hashes(shared: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(_unpack, shared["hashes"])])


def _shared_hashes(groups: pd.DataFrame) -> pd.DataFrame:
    """Of one range of a host's hashes, those of each group that another group has too."""
    hashes = [_unpack(packed) for packed in groups["hashes"]]
    distinct, counts = np.unique(np.concatenate(hashes), return_counts=True)
    shared = distinct[counts > 1]
    groups["hashes"] = [_pack(np.intersect1d(own, shared, assume_unique=True)) for own in hashes]
    return groups.loc[[len(h) > 0 for h in groups["hashes"]], ["host", "group", "hashes"]]


def _extract(pages: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """Main texts of one group of a host's pages, given the runs that other groups have too."""
    split = _blocks(pages)
    streams = _streams(split)
    texts, repeated = [], []
    for blocks, article, words, covered in zip(split, pages["article"], streams, repeated_runs(streams, elsewhere=_all_hashes(shared))):
        kept, at = [], 0
        for block in blocks:
            n = block.count(" ") + 1
            kept.append(block if article else " ".join(w for w, c in zip(words[at : at + n], covered[at : at + n]) if not c))
            at += n
        texts.append("\n\n".join(filter(None, kept)))
        repeated.append(int(covered.sum()))
    return pd.DataFrame({"row": pages["row"], "text": texts, "repeated_words": repeated})


def extract_main_text(pages: DataFrame, carried: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``carried`` of every page with ``text`` and ``repeated_words``.

    ``text`` holds the main text's blocks joined by empty lines; it is empty if
    there is none or the page is null. ``repeated_words`` counts its words that
    lie in long runs shared with any other page of the host. An empty table
    gives an empty result. Each repeated row gives a row, and counts as another
    page of its host.
    """
    rows = pages.select(
        F.to_json(F.struct(*[pages[c] for c in carried])).alias("row"),
        host_of(pages["url"]).alias("host"),
        F.xxhash64(*carried).alias("line"),
        pages["html"].alias("html"),
    )
    large = pages.groupBy(host_of(pages["url"]).alias("large_host")).count()
    large = large.where(F.col("count") > PAGES_PER_GROUP).withColumn("groups", F.ceil(F.col("count") / PAGES_PER_GROUP))
    few = large.count() <= MAX_BROADCAST_HOSTS
    dealt = rows.join(F.broadcast(large) if few else large, F.col("host") == F.col("large_host"), "left")
    groups = F.coalesce("groups", F.lit(1)).cast("int")
    parsed = dealt.select("row", "host", F.pmod("line", groups).cast("int").alias("group"), groups.alias("groups"), "html").mapInPandas(
        _parse, "row string, host string, group int, groups int, article boolean, blocks binary"
    )
    by_group = parsed.groupBy("host", "group")
    sent, back = "host string, group int, range int, hashes binary", "host string, group int, hashes binary"
    phrases = by_group.applyInPandas(_group_phrases, sent).groupBy("host", "range").applyInPandas(_shared_hashes, back)
    runs = by_group.cogroup(phrases.groupBy("host", "group")).applyInPandas(_group_runs, sent)
    shared = runs.groupBy("host", "range").applyInPandas(_shared_hashes, back)
    extracted = by_group.cogroup(shared.groupBy("host", "group")).applyInPandas(_extract, "row string, text string, repeated_words bigint")
    schema = pages.select(*carried).schema
    return extracted.select(F.from_json("row", schema).alias("row"), "text", "repeated_words").select(
        *[F.col("row")[c].alias(c) for c in carried], "text", "repeated_words"
    )
