"""Main text of web pages, with a style tree per site.

All pages of a host are merged into one tree of element paths. A branch is
important if its blocks differ from page to page: in what they say (content)
and in how many of them stand there (presentation). Menus and notices repeat,
articles do not. Every page loses its low-importance branches, and single texts
that stand on most pages of the site. Where a page marks its article, this
raises the importance of the branches inside, most on sites of few pages, and
headings inside always stay: recipes or reviews may all have the same ones.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.llm.storage import small, stored
from katalo.sources.tables import table_path

LEAST_IMPORTANCE = 0.4
CONTENT_SHARE = 0.9
"""Part of a branch's importance that comes from its content, the rest from its presentation."""
ARTICLE_MARK = 1.5
"""Weight of an article mark, against the logarithm of the site's number of pages."""
LEAST_COPIES = 4
"""A text inside articles must stand on so many pages, and on more than half of the site's, to be a notice."""
COPIED_SHARE = 0.7
"""If more of a site's blocks than this repeat in that way, its pages are copies of each other and not full of notices."""

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = {"article", "main"}
_HEADINGS = set("h1 h2 h3 h4 h5 h6 dt th caption figcaption legend summary".split())
_NO_TEXT = set("head nav footer aside menu button select dialog".split())
# Words in class, id and role attributes that mark text beside the article.
_BESIDE = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
disqus dialog footer form menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related search share sharing
sidebar social sponsor sponsored subscribe toolbar widget""".split())
# First words of names that tell what a page has around the element, such as has-sidebar.
_LAYOUT = {"has", "no", "with", "without"}


def blocks(page: str) -> list[tuple[str, bool, str]]:
    """The blocks of text of a page in order: element path, whether it stands in an article, and text.

    Text beside the article by its element or by the names it carries is left
    out. Names do not count on the body or around an article, nor on a page
    without articles that would lose all its text by them. Unclosed elements
    end with the element around them.
    """
    found: list[tuple[str, bool, str, int]] = []
    open_tags: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]  # tag, path, in an article, beside it, innermost of named
    named, around = [0], {0}  # elements beside the article by name, each with the one around it; those around an article
    text: list[str] = []

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words and not open_tags[-1][3]:
            found.append((open_tags[-1][1], open_tags[-1][2], words, open_tags[-1][4]))

    at = 0
    for m in _MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE and not m[2] and not _NAMES.search(m[4]):
            continue
        if m[2]:
            if tag not in _INLINE or any(t[0] == tag for t in open_tags[-1:]):
                flush()
                for i in range(len(open_tags) - 1, 0, -1):
                    if open_tags[i][0] == tag:
                        del open_tags[i:]
                        break
            continue
        each = [re.findall("[a-z]+", name) for n in _NAMES.finditer(m[4]) for name in (n[1] or n[2] or n[3] or "").lower().split()]
        names = {w for name in each for w in name}
        telling = {w for name in each if name and name[0] not in _LAYOUT for w in name} if tag not in ("html", "body") else set()
        if tag in _INLINE and not telling & _BESIDE:
            continue
        flush()
        if tag in _VOID or m[4].endswith("/"):
            continue
        if open_tags[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") or open_tags[-1][0] == "p" and tag not in _INLINE:
            open_tags.pop()
        _, path, inside, beside, name = open_tags[-1]
        beside = beside or tag in _NO_TEXT or not inside and tag == "header"
        if tag == "form" or telling & _BESIDE or not inside and "header" in telling and tag not in _MAIN:
            named.append(name)
            name = len(named) - 1
        elif tag in _MAIN and not inside and not beside:
            outer = name
            while outer not in around:
                around.add(outer)
                outer = named[outer]
        open_tags.append((tag, f"{path}/{'.'.join([tag, *sorted(names)])}", inside or tag in _MAIN, beside, name))
    text.append(page[at:])
    flush()
    out = [False]
    for i, outer in enumerate(named[1:], 1):
        out.append(out[outer] or i not in around)
    kept = [b[:3] for b in found if not out[b[3]]]
    return kept if kept or any(inside for _, inside, _, _ in found) else [b[:3] for b in found]


def host_of(url: str) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?|[/?#].*$|:\d+(?=$|[/?#])", "", url.strip().lower(), flags=re.S)


def _parsed(pages: DataFrame) -> DataFrame:
    kind = pa.list_(pa.struct([("branch", pa.int64()), ("content", pa.int64()), ("text", pa.string())]))
    tree = pa.list_(pa.struct([("branch", pa.int64()), ("content", pa.int64()), ("blocks", pa.int64()), ("marked", pa.bool_()), ("heading", pa.bool_())]))
    number = lambda s: xxhash.xxh64_intdigest(s) - (1 << 63)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, contents, texts, nodes = [], [], [], []
            for url, page in zip(batch["url"].to_pylist(), batch["html"].to_pylist(), strict=True):
                found = blocks(page or "")
                count = Counter(path for path, _, _ in found)
                hosts.append(host_of(url or ""))
                contents.append(number("\n".join(f"{path} {text}" for path, _, text in found)))
                own = [(number(path), number(f"{path} {text}")) for path, _, text in found]
                texts.append([{"branch": b, "content": c, "text": text} for (b, c), (_, _, text) in zip(own, found, strict=True)])
                nodes.append([{"branch": b, "content": c, "blocks": count[path], "marked": inside,
                               "heading": inside and path[path.rfind("/") + 1 :].split(".")[0] in _HEADINGS} for (b, c), (path, inside, _) in zip(own, found, strict=True)])
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(hosts, pa.string()), pa.array(contents, pa.int64()),
                                              pa.array(texts, kind), pa.array(nodes, tree)], names=["page_id", "url", "host", "page", "texts", "nodes"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), *(F.col(c).cast("string").alias(c) for c in ("url", "html")))
            .mapInArrow(rows, "page_id long, url string, host string, page long, texts array<struct<branch: long, content: long, text: string>>, "
                              "nodes array<struct<branch: long, content: long, blocks: long, marked: boolean, heading: boolean>>"))


def site_trees(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``host``, ``pages`` and ``nodes`` of the distinct pages: the number of pages, and every block's place in the tree.

    Pages of a host with the same content, such as one page under several
    addresses, count once.
    """
    distinct = parsed.groupBy("host", "page").agg(F.first("nodes").alias("nodes"))
    return distinct.groupBy("host").agg(F.count("*").alias("pages")), distinct.select("host", "nodes")


def low_branches(parsed: DataFrame) -> DataFrame:
    """``host`` and ``low``, the branches and single texts that belong to the site and not to an article.

    With ``m`` pages of a host, a text that stands on ``n`` of them has the
    entropy ``log n / log m``; content importance is one less the mean over a
    branch's texts. Presentation importance is the entropy, to the base ``m``,
    of how many blocks the branch has on a page. A host's only page is
    important as a whole. Headings in articles are never low.
    """
    pages, trees = site_trees(parsed)
    base = F.log(F.greatest("pages", F.lit(2)))
    texts = (trees.select("host", F.inline(F.array_distinct("nodes"))).groupBy("host", "branch", "content")
             .agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("marked", "heading"))).join(pages, "host"))
    content = texts.groupBy("host", "branch").agg((1 - F.avg(F.log("n") / base)).alias("content"), *(F.first(c).alias(c) for c in ("pages", "marked", "heading")))
    shapes = trees.select("host", F.explode(F.array_distinct(F.transform("nodes", lambda n: F.struct(n["branch"].alias("branch"), n["blocks"].alias("blocks"))))).alias("s"))
    shapes = shapes.groupBy("host", "s.branch", "s.blocks").agg(F.count("*").alias("n"))
    shape = (shapes.groupBy("host", "branch").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("logs"))
             .select("host", "branch", (F.log("total") - F.col("logs") / F.col("total")).alias("entropy")))
    both = CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * F.least(F.lit(1.0), F.col("entropy") / base)
    importance = F.when(F.col("marked"), (both * base + ARTICLE_MARK) / (base + ARTICLE_MARK)).otherwise(both)
    branches = content.join(shape, ["host", "branch"]).where((F.col("pages") > 1) & ~F.col("heading") & (importance < LEAST_IMPORTANCE)).select("host", "branch")
    common = (F.col("n") >= LEAST_COPIES) & (2 * F.col("n") > F.col("pages"))
    varied = (texts.where(~F.col("heading")).groupBy("host").agg((F.sum(F.when(common, F.col("n")).otherwise(0)) / F.sum("n")).alias("copied"))
              .where(F.col("copied") <= COPIED_SHARE))
    notices = texts.where(common & ~F.col("heading")).join(varied, "host").select("host", "content")
    return branches.union(notices).groupBy("host").agg(F.collect_set("branch").alias("low"))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page without the site around it.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space. Returns one row per
    row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``,
    ``text`` and ``n_chars``. Null and empty pages have an empty text; pages
    without a url form one site.
    """
    parsed = stored(_parsed(pages), "page-blocks")
    low = small(stored(low_branches(parsed), "page-branches"))
    site = F.coalesce("low", F.array().cast("array<long>"))
    kept = F.filter("texts", lambda b: ~F.array_contains(site, b["branch"]) & ~F.array_contains(site, b["content"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return parsed.join(low, "host", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all of ``pages``."""
    return main_text(spark.read.parquet(table_path(data_dir, "pages")))
