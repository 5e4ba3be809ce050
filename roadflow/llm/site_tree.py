"""Main text of web pages, found by comparing the pages of a site.

Pages of one site share a frame: menus, adverts and footers stand in the same
branches of every page and say much the same, while the branch of the article
says something new each time. The pages of a site are merged into one tree,
each branch gets an importance from how much its content and its layout vary,
and branches of low importance are cut from every page. What varies like an
article and is none, such as reader comments, is told by its element or name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadflow.llm.tables import broadcast_if_small
from roadflow.llm.words import in_chunks
from roadflow.session import checkpointed

MARKUP = re.compile(
    r"""(?P<text>[^<]+)|<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"""
    r"""(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<sign><)""", re.S)
#: Elements whose content is no markup and no text of the page.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that hold a block of text of their own. A new one ends an open one of the same set.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "caption", "pre", "figcaption",
               "summary", "legend", "option", "address"}
#: Elements that are branches of the tree.
BRANCHES = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form",
            "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr", "blockquote", "figure", "fieldset", "details",
            "dialog", "menu", "select", "button", "template", "noscript", "svg", "center", "search", "hgroup"}
#: Elements, roles and words of a class or id that name a page's frame.
FRAME_TAGS = {"head", "nav", "footer", "aside", "dialog", "menu", "select", "button", "template", "noscript",
              "svg", "search"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
FRAME_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu",
               "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup",
               "promo", "promotion", "related", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
               "sponsored", "subscribe", "toolbar", "widget"}
#: The branch that holds what the page is about; what repeats inside is still content.
CONTENT = {"article", "main"}
#: Parts of a class that say what stands in or beside a branch, not what it is.
BESIDE = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Branch:
    """One element of a page: its place in the tree and what it holds.

    ``frame`` is whether it or an element around it is part of the frame for
    sure, ``named`` whether its own name says so.
    """

    tag: str
    path: int
    frame: bool = False
    named: bool = False
    content: bool = False
    children: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


def _open(tag: str, rest: str, above: Branch) -> Branch:
    names = {"class": "", "id": "", "role": ""}
    if rest:
        for name, *values in ATTRIBUTE.findall(rest):
            names[name.lower()] = next(filter(None, values), "")
    label = f"{names['class']} {names['id']}"
    words, own = ({w.lower() for w in WORD.findall(x)} for x in (label, BESIDE.sub("", label)))
    if tag in CONTENT:
        # blogs put topics and settings into an article's class ("tag-cookies", "comments-open"); only a whole name counts
        own = set(label.lower().split())
    page = tag in {"html", "body"}
    frame = above.frame or tag in FRAME_TAGS or "hidden" in names or names["role"].lower() in FRAME_ROLES
    named = bool(own & FRAME_WORDS) or not above.content and (tag == "header" or "header" in own)
    # digits differ between pages ("post-123"), so they are no part of a branch's name
    label = f"{above.path}>{tag}.{' '.join(sorted(words))}"
    return Branch(tag, xxh64_intdigest(label) >> 1, frame and not page, named and not page, above.content or tag in CONTENT)


def read_page(html: str) -> tuple[list[tuple[str, tuple[Branch, ...]]], list[Branch]]:
    """Blocks of text in page order, each with the branches around it, and all branches.

    Broken markup is read as browsers do: an open element ends with the one
    around it, and a page may stop anywhere.
    """
    root = Branch("", 0)
    stack, blocks, branches, words = [root], [], [], []

    def close_block() -> None:
        if words:
            text = " ".join(unescape("".join(words)).split())
            words.clear()
            if text:
                blocks.append((text, tuple(stack)))
                for branch in stack:
                    branch.texts.append(text)

    at, size = 0, len(html)
    while at < size:
        m = MARKUP.match(html, at)
        at = m.end()
        if m["text"] or m["sign"]:
            words.append(m[0])
            continue
        tag = (m["name"] or "").lower()
        if tag == "br":
            words.append(" ")
        elif tag in RAW and not m["end"]:
            close = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else size
        elif tag in TEXT_BLOCKS or tag == "hr":
            close_block()
            if not m["end"]:
                stack[-1].children.append(tag)
        elif tag in BRANCHES:
            close_block()
            if not m["end"]:
                stack[-1].children.append(tag)
                branches.append(_open(tag, m["rest"], stack[-1]))
                stack.append(branches[-1])
            elif any(b.tag == tag for b in stack):
                while stack.pop().tag != tag:
                    pass
    close_block()
    size = sum(len(text) for text, _ in blocks)
    for branch in branches:
        # some servers put a whole page into a form; one to fill in holds little of the text
        if branch.tag == "form" and 2 * sum(map(len, branch.texts)) <= size:
            branch.named = True
    return blocks, branches


def _in_frame(around: tuple[Branch, ...]) -> bool:
    """Whether a block stands in the frame, by the elements around it and their names.

    The name of a wrapper says nothing about the article or main element inside it.
    """
    if around[-1].frame:
        return True
    for above, branch in zip(around[-2::-1], around[:0:-1]):
        if branch.named:
            return True
        if branch.content and not above.content:
            return False
    return False


def _looks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page: a hash of it all, and hashes of the content and the layout of its branches."""
    for batch in in_chunks(batches):
        out = []
        for html in batch.column(1).to_pylist():
            seen = {}
            for b in read_page(html)[1]:
                if not b.content and b.tag not in {"html", "body"}:
                    texts, layout = seen.setdefault(b.path, ([], []))
                    texts += b.texts
                    # runs of equal elements count as one: a longer text is no other layout
                    layout += [c for i, c in enumerate(b.children) if not i or c != b.children[i - 1]]
            out.append([{"path": path, "side": side, "look": xxh64_intdigest("\n".join(parts)) >> 1}
                        for path, sides in seen.items() for side, parts in enumerate(sides)])
        pages = [xxh64_intdigest(html) >> 1 for html in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(pages, pa.int64()), pa.array(out, LOOKS)], ["site", "page", "looks"])


LOOKS = pa.list_(pa.struct([(name, pa.int64()) for name in ("path", "side", "look")]))


def branch_variety(pages: DataFrame) -> DataFrame:
    """How much each branch of a ``site`` varies between its pages, above 0 and up to 1.

    That is the number of equally frequent looks with the same entropy, per
    page: 1 if no two pages agree, one over the pages if all do. Content
    counts three times as much as layout, and copies of a page count once.
    """
    looks = (pages.mapInArrow(_looks, "site string, page long, looks array<struct<path:long,side:long,look:long>>")
             .dropDuplicates(["site", "page"]).select("site", F.inline("looks"))
             .groupBy("site", "path", "side", "look").agg(F.count("*").alias("found")))
    n, c = F.col("pages"), F.col("found")
    by_side = looks.groupBy("site", "path", "side").agg(F.sum(c).alias("pages"), F.sum(c * F.log(c)).alias("s"))
    # the entropy is log(n) - s / n
    return by_side.groupBy("site", "path").agg(
        F.max(n).alias("pages"), F.sum(F.exp(-F.col("s") / n) * F.when(F.col("side") == 0, 0.75).otherwise(0.25)).alias("variety"))


def frame_branches(pages: DataFrame, least: float = 0.4, least_pages: int = 10, prior_pages: int = 5) -> DataFrame:
    """For each ``site``, the paths of branches of low importance, as ``frame``.

    ``pages`` has ``site`` and ``html``. A site with few pages says little, so
    the variety of its branches is mixed with the mean variety that the same
    branches have within the sites of several pages, which counts as
    ``prior_pages`` pages. A branch seen on fewer than ``least_pages`` pages of
    such sites is kept.
    """
    own = checkpointed(branch_variety(pages))
    n, variety = F.col("pages"), F.col("variety")
    usual = own.where(n > 1).groupBy("path").agg(
        F.sum(n).alias("all_pages"), (F.sum(n * variety) / F.sum(n)).alias("usual"))
    # one page of a site can't show what repeats there
    seen = F.when(n > 1, n).otherwise(0)
    importance = (seen * variety + prior_pages * F.col("usual")) / (seen + prior_pages)
    return (own.join(usual, "path").where((F.col("all_pages") >= least_pages) & (importance < least))
            .groupBy("site").agg(F.collect_list("path").alias("frame")))


def main_text(html: str | None, frame: set[int], by_name: bool = True) -> str:
    """Text of a page without its frame, blocks separated by an empty line.

    ``frame`` has the paths of unimportant branches; an article inside one
    stays. With ``by_name``, branches that name themselves part of the frame
    are cut as well.
    """
    return "\n\n".join(text for text, around in read_page(html or "")[0]
                       if not (by_name and _in_frame(around))
                       and (around[-1].content or not any(b.path in frame for b in around)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      by_name: bool = True) -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col`` and ``text``.

    Cut are branches whose importance on their site is low, and those that
    name themselves part of the frame though they vary (comments, forms,
    footers with changing lines, adverts) unless ``by_name`` is off. Character references are decoded, white
    space in a block becomes one space, and blocks are joined in page order
    by an empty line. Nothing else is dropped.

    A null or empty page has an empty text. Pages with a null url or one
    without a host form one site. Repeated rows are each returned. Other
    columns aren't read. A site with very many pages is split by the adaptive
    join; a page meets only the short list of its site's frame branches.
    """
    site = F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^\w[\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(site.alias("site"), F.col(html_col).cast("string").alias("html"), F.col(id_col).alias("id"),
                        F.col(url_col).alias("url"))
    frames = broadcast_if_small(frame_branches(rows.select("site", F.coalesce("html", F.lit("")).alias("html"))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            texts = [main_text(html, set(frame or ()), by_name) for html, frame in
                     zip(batch.column(1).to_pylist(), batch.column(4).to_pylist())]
            yield pa.record_batch([batch.column(2), batch.column(3), pa.array(texts, pa.string())], ["id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return (rows.join(frames, "site", "left").select("site", "html", "id", "url", "frame")
            .mapInArrow(extract, f"id {kinds['id']}, url {kinds['url']}, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
