"""Main text of web pages with the help of a style tree for each site.

Pages of one host share their layout.  Merging their element trees shows which branches say the same on
every page: those are menus and notices, whatever their markup (Yi, Liu and Li, "Eliminating Noisy
Information in Web Pages", 2003).  A branch's importance has two parts, both from entropies over the
host's pages: how differently it is built, and how few pages share its texts.  An article element adds
to it.  Branches of low importance are taken out of every page, and so is what the markup itself declares
as no part of the article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Branches below this importance are noise, on hosts with at least so many pages.
IMPORTANCE, PAGES = 0.3, 3
#: What a branch in or around an article element has more.
ARTICLE = 0.2
#: Weight of a branch's build against that of its texts.
BUILD = 0.1
#: A host with more than one of so many shares of all pages is dealt into parts of that size.
SHARES = 1_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_LABELS = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br td th".split())
#: Elements that are never part of an article.
_NOISE_TAGS = set("nav aside footer form button select option dialog menu template svg canvas object audio video head".split())
#: Words in class, id or role that say so of any other element.
_NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


class Block(NamedTuple):
    """A paragraph, heading or the like: its branch, if it is in an article, and its text."""

    branch: str
    in_article: bool
    text: str


def _labels(rest: str) -> tuple[str, bool, bool]:
    """Class and id of an element, if it is hidden, and if its labels speak of noise."""
    names, hidden, noise = [], False, False
    for name, value in _LABELS.findall(rest):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            hidden = True
        elif name in ("class", "id", "role"):
            names.append(value)
            noise = noise or any(x.lower() in _NOISE_WORDS for x in _WORD.findall(value))
    return re.sub(r"\d+", "0", " ".join(names)), hidden, noise


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without elements whose markup says that they are noise.

    Labels such as "sidebar" do not count on an element that is or holds an article, nor, on a page
    without one, on an element with most of the text.  Understands unclosed elements, and pages that
    break off anywhere.
    """
    found: list[tuple[Block, tuple[int, ...]]] = []
    labelled: list[tuple[int, int]] = []  # depth and number of the open elements with such labels
    holders: set[int] = set()
    numbers = count()
    stack: list[tuple[str, str, bool]] = []  # tag, branch, noise
    text: list[str] = []
    noisy = articles = at = 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            inner = next((branch for tag, branch, _ in reversed(stack) if tag not in _INLINE), "")
            found.append((Block(inner, articles > 0, words), tuple(number for _, number in labelled)))
        text.clear()

    def leave(depth: int) -> None:
        nonlocal noisy, articles
        for tag, _, noise in stack[depth:]:
            noisy -= noise
            articles -= tag in ("article", "main")
        del stack[depth:]
        while labelled and labelled[-1][0] >= depth:
            labelled.pop()

    for token in _TOKEN.finditer(page):
        if not noisy:
            text.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        elif tag in ("br", "td", "th") and not noisy:
            text.append(" ")
        if token["close"]:
            depth = next((x for x in range(len(stack) - 1, -1, -1) if stack[x][0] == tag), None)
            if depth is not None:
                leave(depth)
        elif tag not in _VOID and not token["rest"].endswith("/"):
            if tag not in _INLINE or tag in ("td", "th"):
                # A paragraph ends where the next block begins, an item or row where its sibling does.
                while stack and (stack[-1][0] in _INLINE or stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "dt", "dd", "tr")):
                    leave(len(stack) - 1)
            labels, hidden, named = _labels(token["rest"]) if token["rest"].strip() else ("", False, False)
            noise = (hidden and tag not in ("html", "body")) or (named and tag in _INLINE) or tag in _NOISE_TAGS or (tag == "header" and not articles)
            if tag in ("article", "main"):
                # An article within another one is a comment or the like.
                if all(outer != "article" for outer, _, _ in stack):
                    holders.update(number for _, number in labelled)
            elif named and tag not in _INLINE and tag not in ("html", "body"):
                labelled.append((len(stack), next(numbers)))
            branch = f"{stack[-1][1] if stack else ''}/{tag}{'.' + labels if labels else ''}"
            stack.append((tag, branch, noise))
            noisy += noise
            articles += tag in ("article", "main")
    if not noisy:
        text.append(page[at:])
    flush()
    if not any(block.in_article for block, _ in found):
        size: Counter[int] = Counter()
        for block, inside in found:
            size.update(dict.fromkeys(inside, len(block.text)))
        holders.update(number for number, n in size.items() if 2 * n > sum(len(block.text) for block, _ in found))
    return [block for block, inside in found if holders.issuperset(inside)]


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(maxsize=100_000)
def _branches(branch: str) -> tuple[int, ...]:
    """Hashes of a branch and those above it, below the page's body."""
    parts = branch.split("/")
    return tuple(_hash("/".join(parts[:size])) for size in range(2, len(parts) + 1) if parts[size - 1].split(".")[0] not in ("html", "body"))


def noisy_branches(pages: DataFrame) -> DataFrame:
    """Rows (host, noise): the hashed branches of low importance of each host that has any.

    Pages with the same article count once, as copies would make it look like a menu.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = blocks(page)
                article = [block for block in found if block.in_article]
                around = {x for block in article for x in _branches(block.branch)}
                copy = _hash("\n".join(block.text for block in article or found))
                texts: dict[int, list[str]] = {}
                for block in found:
                    for branch in _branches(block.branch):
                        texts.setdefault(branch, []).append(block.text)
                for branch, said in texts.items():
                    rows += [(host, branch, False, text, copy, branch in around) for text in set(said)]
                    rows.append((host, branch, True, str(len(said)), copy, branch in around))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["host", "branch", "build", "feature", "copy", "article"])

    schema = "host long, branch long, build boolean, feature string, copy long, article boolean"
    features = pages.select("host", "html").mapInArrow(run, schema).withColumn("feature", F.xxhash64("feature"))
    once = features.groupBy("host", "branch", "build", "feature", "copy").agg(F.max("article").alias("article"))
    spread = once.groupBy("host", "branch", "build", "feature").agg(F.count("*").alias("n"), F.max("article").alias("article"))
    on = F.sum(F.when(F.col("build"), F.col("n")))
    shared = F.sum(F.when(~F.col("build"), F.col("n") * F.log("n"))) / F.sum(F.when(~F.col("build"), F.col("n")))
    alike = F.sum(F.when(F.col("build"), F.col("n") * F.log("n")))
    nodes = spread.groupBy("host", "branch").agg(on.alias("pages"), shared.alias("shared"), alike.alias("alike"), F.max("article").alias("article")).where(F.col("pages") >= PAGES)
    text_part = 1 - F.col("shared") / F.log("pages")
    build_part = 1 - F.col("alike") / (F.col("pages") * F.log("pages"))
    importance = BUILD * build_part + (1 - BUILD) * text_part + F.when(F.col("article"), ARTICLE).otherwise(0)
    low = nodes.where(importance < IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("branch").alias("noise"))


def _size(found: list[Block]) -> int:
    return sum(len(block.text) for block in found)


def _article(found: list[Block], noise: set[int]) -> list[Block]:
    """The blocks of a page that make its article, given the noisy branches of its host."""
    left = [block for block in found if noise.isdisjoint(_branches(block.branch))]
    inside = [block for block in found if block.in_article]
    if 2 * _size([block for block in left if block.in_article]) < _size(inside):
        # Other pages have nearly the same article: what they share is no notice.
        left = [block for block in found if block.in_article or noise.isdisjoint(_branches(block.branch))]
    inside = [block for block in left if block.in_article]
    return inside if 2 * _size(inside) >= _size(left) else left


def _text_blocks(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, host, branches, inside, text): the blocks of each page, their texts joined by line feeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page) for page in batch.column(3).to_pylist()]
            branches = pa.array([[block.branch for block in page] for page in found], pa.list_(pa.string()))
            inside = pa.array([[block.in_article for block in page] for page in found], pa.list_(pa.bool_()))
            text = pa.array(["\n".join(block.text for block in page) for page in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], branches, inside, text], ["page_id", "url", "host", "branches", "inside", "text"])

    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, host long, branches array<string>, inside array<boolean>, text string"
    return pages.select("page_id", "url", "host", "html").mapInArrow(run, schema)


def _host_parts(pages: DataFrame) -> DataFrame:
    """Rows (host, parts) of the hosts that have more than a share of all pages, fewer than ``SHARES`` at any size."""
    share = pages.count() // SHARES + 1
    sizes = pages.groupBy("host").agg(F.count("*").alias("n")).where(F.col("n") > share)
    return sizes.select("host", F.ceil(F.col("n") / share).alias("parts"))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url and text, its blocks joined by line feeds.

    Takes page_id, url and html.  What the noisy branches leave of a page is its article; if article
    or main elements have at least half of that text, only theirs is.  A NULL or empty page has an empty text.  White space
    in a block, line breaks included, is one space.  Pages without a host in their url form one site.
    Each row gives a row, also where page_id or whole rows repeat.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.xxhash64(host).alias("host"))
    parts = F.broadcast(_host_parts(pages))
    count = F.coalesce("parts", F.lit(1))
    noise = noisy_branches(pages).join(parts, "host", "left").select("host", "noise", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("part"))
    dealt = _text_blocks(pages).join(parts, "host", "left").withColumn("part", F.pmod(F.xxhash64("url", "page_id"), count))
    marked = dealt.join(noise, ["host", "part"], "left").select("page_id", "url", "branches", "inside", "text", "noise")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for branches, inside, text, noise in zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True):
                # A page without blocks has no branch for the one empty text that split gives.
                found = [Block(*block) for block in zip(branches, inside, text.split("\n"), strict=False)]
                texts.append("\n".join(block.text for block in _article(found, set(noise or ()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return marked.mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
