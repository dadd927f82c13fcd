"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of text blocks, each named by the elements around it; runs of equal
blocks fold into repeated groups. The streams of a host's pages are aligned one after another:
what all have stays, what some lack becomes optional, what repeats in some becomes a repeated
group, and differing text becomes a slot. The result is the host's wrapper, a regular expression
without alternatives. Its slots tell the article from what surrounds it: slots in elements that
name their role (navigation, adverts, comments and the like) are never text, nor are those that
hold the same text on every page or, outside the article, little but links.

Pages are first reduced to their distinct streams, so a host with a third of all pages costs a few
rows per task; wrappers are inferred for parts of a host and then merged.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.llm.url_templates import url_host
from kpiworks.sources.tables import read_table

#: Elements whose content is no text, and those without an end tag.
SILENT = set("script style template noscript svg math head title select option textarea button iframe "
             "object audio video canvas datalist".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr label".split())
#: An open element of these ends when one of the named elements begins.
CLOSED_BY = {"p": set("p div ul ol dl table section article aside nav header footer main form h1 h2 h3 h4 h5 h6 "
                      "pre blockquote figure hr address fieldset details".split()),
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}}
BARRIERS = set("ul ol dl table article section div body".split())
#: Elements, and words of class, id and role attributes, that name what is not the article.
OTHER_PARTS = set("nav footer aside form menu dialog".split())
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:nav\w*|menu\w*|breadcrumbs?|header|masthead|banner|footer|sidebar\w*|side|aside|ads?|adverts?\w*|"
    r"advertisements?|promo\w*|sponsor\w*|comments?|comment\w*|disqus\w*|repl(?:y|ies)|respond|cookies?\w*|consent|gdpr|"
    r"notices?|alerts?|popups?|modal|overlay|newsletter|subscri\w+|signup|login|search\w*|share\w*|sharing|social\w*|"
    r"related\w*(?![_-]works?\b)|recommend\w*|widget\w*|pagination|pager|toolbar|complementary|contentinfo|navigation)(?=$|[\s_-])", re.I)
ARTICLE = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)|\.(?:\S*[ _-])?(?:article|post|entry|story|content|main)(?:[ _-]|/|$)", re.I)
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|</?([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|$)|</?[A-Za-z][^<>]*>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Attributes whose values do not tell whether an element is hidden, and what does.
OTHER_ATTRIBUTES = re.compile(r"(?<![\w:-])(?!(?:style|hidden|aria-hidden)\b)[\w:-]+\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?<![\w-])hidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
HEADING = re.compile(r"(?:^|/)h[1-6][^/]*$")
MANY_PAGES = 5
PARTS = 16


def blocks(page: str) -> list[tuple[str, str, bool, float]]:
    """The text blocks of a page: the path of named elements around each, its text with white
    space made single, whether its surroundings name another role than the article, and the share
    of its characters within links. Unclosed and unmatched tags are borne."""
    out: list[tuple[str, str, bool, float]] = []
    stack: list[tuple[str, str, bool]] = []  # element, its name in paths, other role
    text: list[str] = []
    linked = at = links = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            out.append(("/".join(n for _, n, _ in stack if n), joined, any(o for *_, o in stack), linked / len(joined)))
        text.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        plain = html.unescape(raw)
        text.append(plain)
        if links:
            linked += len(plain.strip())

    while at < len(page):
        found = TOKEN.search(page, at)
        say(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        tag = (found[1] or "").lower()
        if not tag:
            continue
        closing = page.startswith("</", found.start())
        if tag in SILENT and not closing:
            if tag not in INLINE:
                flush()
            if tag == "head":  # its end tag may be missing
                end = re.compile(r"</head\s*>|<body\b", re.I).search(page, at)
                at = at if not end else end.start() if end[0][1] != "/" else end.end()
            elif not found[2].rstrip().endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            if tag == "br":
                text.append(" ")
            if not (tag in ("span", "label") and OTHER_NAMES.search(" ".join(filter(None, sum(NAMES.findall(found[2]), ()))))):
                continue
            if closing:
                continue
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else at
            continue
        flush()
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        for i in range(len(stack) - 1, -1, -1):
            if tag in CLOSED_BY.get(stack[i][0], ()):
                del stack[i:]
                break
            if stack[i][0] in BARRIERS:
                break
        if tag in VOID or found[2].rstrip().endswith("/"):
            continue
        names = " ".join(filter(None, sum(NAMES.findall(found[2]), ())))
        other = (tag in OTHER_PARTS or tag == "header" or bool(HIDDEN.search(OTHER_ATTRIBUTES.sub("", found[2])))
                 or tag not in ("html", "body", "article", "main") and bool(OTHER_NAMES.search(names)))
        stack.append((tag, tag + ("." + " ".join(names.split()[:3]) if names else ""), other))
    flush()
    return out


def digest(text: str) -> str:
    """Stands for a whole text where texts are compared."""
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def folded(paths: list[str]) -> list[tuple[str, bool]]:
    """Paths with runs of up to three repeating ones written once and marked as repeated."""
    out = [(p, False) for p in paths]
    for period in (1, 2, 3):
        done: list[tuple[str, bool]] = []
        i = 0
        while i < len(out):
            group = [p for p, _ in out[i:i + period]]
            j = i + period
            while len(group) == period and [p for p, _ in out[j:j + period]] == group:
                j += period
            if j > i + period:
                done += [(p, True) for p in group]
                i = j
            else:
                done.append(out[i])
                i += 1
        out = done
    return out


def aligned(wrapper: list[dict], other: list[dict]) -> list[dict]:
    """The wrapper of both: a longest common series of paths stays; the rest becomes optional."""
    n, m = len(wrapper), len(other)
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            best[i][j] = (best[i + 1][j + 1] + 1 if wrapper[i]["path"] == other[j]["path"]
                          else max(best[i + 1][j], best[i][j + 1]))
    out, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and j < m and wrapper[i]["path"] == other[j]["path"]:
            a, b = wrapper[i], other[j]
            out.append({"path": a["path"], "optional": a["optional"] or b["optional"],
                        "repeated": a["repeated"] or b["repeated"], "pages": a["pages"] + b["pages"],
                        "linked": a["linked"] + b["linked"],
                        "text": a["text"] if a["text"] == b["text"] else None})
            i, j = i + 1, j + 1
        elif j >= m or i < n and best[i + 1][j] >= best[i][j + 1]:
            out.append(wrapper[i] | {"optional": True})
            i += 1
        else:
            out.append(other[j] | {"optional": True})
            j += 1
    return out


SLOT = "struct<path:string,optional:boolean,repeated:boolean,pages:bigint,linked:double,text:string>"


def page_streams(pages: DataFrame) -> DataFrame:
    """Distinct folded streams of each host with the number of different pages, their blocks' share
    of links, and the digest of a block's text where all pages of the stream have the same. Pages
    with equal blocks count once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for host, page in zip(frame["host"], frame["html"]):
                found = blocks(page or "")
                steps = folded([p for p, *_ in found])
                linked, texts = {}, {}
                for path, text, _, share in found:
                    linked.setdefault(path, []).append(share)
                    texts[path] = None if path in texts else digest(text)
                rows.append((host, digest(repr(found)), "\n".join(p + "\t+" * r for p, r in steps),
                             [sum(linked[p]) / len(linked[p]) for p, _ in steps], [texts[p] or "" for p, _ in steps]))
            yield pd.DataFrame(rows, columns=["host", "page", "stream", "linked", "texts"])

    rows = pages.select("host", "html").mapInPandas(
        run, "host string, page string, stream string, linked array<double>, texts array<string>")
    rows = rows.filter(F.size("texts") > 0).dropDuplicates(["host", "page"])
    step = F.transform(F.split("stream", "\n"), lambda s: F.struct(
        F.substring_index(s, "\t", 1).alias("paths"), s.endswith("\t+").alias("repeated")))
    slots = rows.select("host", "stream", F.posexplode(F.arrays_zip(step.alias("step"), "linked", "texts")).alias("at", "x"))
    slots = slots.select("host", "stream", "at", F.struct("x.step.paths", "x.step.repeated", "x.linked", "x.texts").alias("x"))
    slots = slots.groupBy("host", "stream", "at").agg(
        F.first("x.paths").alias("path"), F.first("x.repeated").alias("repeated"), F.count("*").alias("pages"),
        F.sum("x.linked").alias("linked"), F.min("x.texts").alias("low"), F.max("x.texts").alias("high"))
    slot = F.struct("at", F.struct("path", F.lit(False).alias("optional"), "repeated", "pages", "linked",
                                   F.when(F.col("low") == F.col("high"), F.col("low")).alias("text")).alias("slot"))
    return slots.groupBy("host", "stream").agg(F.array_sort(F.collect_list(slot)).alias("s")).select(
        "host", "stream", F.col("s.slot").alias("slots"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper (array of slots) per host, from all its pages (columns host and html)."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[dict] = []
        for slots in sorted(([dict(s) for s in row] for row in group["slots"]), key=lambda s: (-len(s), str(s))):
            wrapper = aligned(wrapper, slots) if wrapper else slots
        return pd.DataFrame({"host": group["host"].iloc[:1], "part": group["part"].iloc[:1], "slots": [wrapper]})

    schema = f"host string, part int, slots array<{SLOT}>"
    parts = page_streams(pages).withColumn("part", F.pmod(F.hash("stream"), F.lit(PARTS)))
    parts = parts.select("host", "part", "slots").groupBy("host", "part").applyInPandas(merge, schema)
    return parts.withColumn("part", F.lit(0)).groupBy("host").applyInPandas(merge, schema).select("host", "slots")


def surroundings(slots: list | None) -> set[tuple[str, str]]:
    """What a wrapper tells from the article's text: paths with the digest of the text that every
    page has there, and paths of mostly links with an empty digest. Within elements named as the
    article, only what no page of the host lacks counts, headings stay, and links are text."""
    out = set()
    for s in slots if slots is not None else []:
        if s["pages"] >= MANY_PAGES:
            named = ARTICLE.search(s["path"])
            if s["text"] and not (named and (s["optional"] or HEADING.search(s["path"]))):
                out.add((s["path"], s["text"]))
            if s["linked"] > 0.6 * s["pages"] and not named:
                out.add((s["path"], ""))
    return out


def main_text(page: str, dropped: set[tuple[str, str]]) -> str:
    """The article's blocks that are not in ``dropped``, joined by empty lines, or all of them if
    none is left; without an article, all blocks that are not of another role and not in
    ``dropped``."""
    found = [(path, text) for path, text, other, _ in blocks(page) if not other]
    kept = [(path, text) for path, text in found if (path, "") not in dropped and (path, digest(text)) not in dropped]
    inner = [[text for path, text in some if ARTICLE.search(path)] for some in (kept, found)]
    return "\n\n".join(inner[0] or inner[1] or [text for _, text in kept])


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per row: its key, url, ``text`` and ``n_chars``. NULL and empty pages give an empty text, as do
    pages without an article's text. Repeated rows each give a row; pages without a host share one
    wrapper. The hosts' wrappers are joined as the planner sees fit by their size."""
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(source).alias("html")).withColumn("host", url_host("url"))
    kind = pages.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            known: dict[str, set[tuple[str, str]]] = {}
            texts = []
            for host, page, slots in zip(frame["host"], frame["html"], frame["slots"]):
                if host not in known:
                    known[host] = surroundings(slots)
                texts.append(main_text(page or "", known[host]))
            yield pd.DataFrame({"key": frame["key"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    joined = rows.join(infer_wrappers(rows), "host", "left")
    return joined.mapInPandas(run, f"key {kind}, url string, text string, n_chars bigint").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages"))
