"""Extracting the main text of web pages with a style tree of each site.

Pages of one host share a template. Merging their element trees by tag and
class shows which branches vary. A branch whose layout and content hardly
differ over the host's pages has low entropy and carries no text of its own,
so it is cut from every page. Elements that name their role, such as menus,
footers, forms and adverts, are cut as well, whatever they hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, slices, table_id, task_id

LEAST_IMPORTANCE = 0.3
"""Branches whose layout and content entropy, each from 0 to 1, stay below this are cut."""
LEAST_PAGES = 5
"""Different pages of a host that must show a branch before it is judged."""

SALTS = 64
"""Parts into which the pages of one host are dealt when its template is joined to them."""

# A tag has a bounded number of characters outside quotes, so that a "<" in plain text is not followed to the end of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]{0,200})((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?){0,4000}+)>|<[!?][^>]{0,4000}>|([^<]+|<)", re.S
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that are never main text.
CUT_TAGS = frozenset(
    "head script style noscript template nav footer aside form button select textarea input iframe svg canvas object video audio dialog menu".split()
)
CUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Words in a class or id that name another role than main text.
CUT_NAMES = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|gdpr|header|masthead|menu|nav\w*|newsletter|notice|"
    r"pager|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
# Beside such a word these tell what the page has, as in has-sidebar or comments-open, not what the element is.
STATE_BEFORE = frozenset("has have with without no hide".split())
STATE_AFTER = frozenset("open closed enabled disabled".split())
NEVER_NAMED = frozenset("html body main article".split())
"""Elements that hold the text, whatever their class says about the page."""
CLOSED_BY = {"p": frozenset("p div article section h1 h2 h3 h4 h5 h6 ul ol table pre blockquote header footer nav aside form".split())}
CLOSED_BY |= {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option", "optgroup"])}
CLOSED_BY |= {"tr": frozenset("tr tbody tfoot".split()), "td": frozenset("td th tr tbody tfoot".split()), "th": frozenset("td th tr tbody tfoot".split())}


@lru_cache(maxsize=100_000)
def names_other_role(names: str, in_main: bool) -> bool:
    """Whether a class or id names another role than main text. A header inside the main part holds its title."""
    for name in names.lower().split():
        words = [word for word in re.split("[_-]+", name) if word]
        for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
            if CUT_NAMES.fullmatch(word) and before not in STATE_BEFORE and after not in STATE_AFTER and not (in_main and word == "header"):
                return True
    return False


@lru_cache(maxsize=100_000)
def style_names(tag: str, names: str) -> str:
    """Classes and ids that an element shares with its like on other pages: none with digits, such as post-17, and none of the whole page."""
    return "" if tag in ("html", "body") else " ".join(name for name in names.split() if not any(map(str.isdigit, name)))


class Branch:
    """One element: its style path, whether it is cut, also by its class or id, and its part of the page's text pieces."""

    __slots__ = ("children", "cut", "end", "main", "named", "parent", "path", "start", "tag")

    def __init__(self, tag: str, names: str, parent: Branch | None, start: int):
        above = parent.path if parent else ""
        self.tag, self.start, self.end, self.children = tag, start, start, []
        self.path = f"{above}/{tag}.{names}" if names else f"{above}/{tag}"
        self.main = tag in ("article", "main") or bool(parent and parent.main)
        self.parent, self.cut, self.named = parent, False, False


def _settle_cuts(pieces: list[str], found: list[Branch]) -> None:
    """Cut named branches and what lies in cut ones, but no branch for its name if it holds the page's main part.

    That part is ``main``, or else the longest article if it is longer than
    all text that would stay without it.
    """
    holders = [branch for branch in found if branch.tag == "main"]
    articles = [branch for branch in found if branch.tag == "article"]
    if not holders and articles:
        sizes = [len(piece.strip()) for piece in pieces]
        longest = max(articles, key=lambda branch: sum(sizes[branch.start : branch.end]))
        size = sum(sizes[longest.start : longest.end])
        for branch in found:
            if branch.cut or branch.named:
                sizes[branch.start : branch.end] = [0] * (branch.end - branch.start)
        holders = [longest] if size > sum(sizes) else []
    for branch in holders:
        while branch.parent:
            branch = branch.parent
            branch.named = False
    for branch in found[1:]:
        branch.cut |= branch.named or branch.parent.cut


def page_branches(html: str) -> tuple[list[str], list[Branch]]:
    """Text pieces of a page in order, and its elements; block ends stand as line feeds."""
    pieces: list[str] = []
    root = Branch("", "", None, 0)
    stack, found = [root], [root]
    at, end = 0, len(html)
    while at < end and (token := TOKEN.match(html, at)):
        at = token.end()
        closing, tag, attributes, text = token.groups()
        if text:
            pieces.append(unescape(text))
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            pieces.append("\n")
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                for branch in stack[depth:]:
                    branch.end = len(pieces)
                del stack[depth:]
            continue
        while stack[-1].tag in CLOSED_BY and tag in CLOSED_BY[stack[-1].tag]:
            stack.pop().end = len(pieces)
        named = {m[1].lower(): next(v for v in m.groups()[1:] if v is not None) for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        names = f"{named.get('class', '')} {named.get('id', '')}".strip()
        branch = Branch(tag, style_names(tag, names), stack[-1], len(pieces))
        # A header inside the article holds its title.
        own_header = tag == "header" and not branch.main
        branch.cut = tag in CUT_TAGS or own_header or named.get("role", "").lower() in CUT_ROLES
        branch.named = bool(names) and tag not in NEVER_NAMED and names_other_role(names, branch.main)
        stack[-1].children.append(tag)
        found.append(branch)
        if tag in RAW_END:
            close = RAW_END[tag].search(html, at)
            at = close.end() if close else end
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(branch)
    for branch in stack:
        branch.end = len(pieces)
    _settle_cuts(pieces, found)
    return pieces, found


def main_text(html: str, unimportant: frozenset[str]) -> str:
    """A page's text without cut branches and those whose style path is unimportant on its host."""
    pieces, branches = page_branches(html)
    kept = [True] * len(pieces)
    for branch in branches:
        if branch.cut or (branch.path in unimportant and not branch.main):
            kept[branch.start : branch.end] = [False] * (branch.end - branch.start)
    return " ".join("".join(piece if keep else "\n" for piece, keep in zip(pieces, kept, strict=True)).split())


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``host, branches``: style paths of each host that look alike on its pages.

    Equal pages count once, so a page that was fetched often does not make
    its own text look like template. Counts are summed in steps, so one host
    may hold most of the pages.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "html"):
            out = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                page = xxhash.xxh64_intdigest(html) - (1 << 63)
                pieces, branches = page_branches(html)
                for branch in branches[1:]:
                    if branch.tag in INLINE or branch.cut or branch.main or branch.tag in ("html", "body"):
                        continue
                    content = " ".join("".join(pieces[branch.start : branch.end]).split())
                    out.append((host, branch.path, page, "content", xxhash.xxh64_intdigest(content) - (1 << 63)))
                    out.append((host, branch.path, page, "layout", xxhash.xxh64_intdigest(" ".join(branch.children)) - (1 << 63)))
            yield pd.DataFrame(out, columns=["host", "path", "page", "feature", "value"])

    seen = pages.where("html is not null").mapInPandas(rows, "host string, path string, page long, feature string, value long")
    spread = seen.distinct().groupBy("host", "path", "feature", "value").agg(F.count("*").cast("double").alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.greatest(F.log(total), F.lit(1e-9))
    judged = spread.groupBy("host", "path", "feature").agg(total.alias("pages"), entropy.alias("entropy"))
    low = judged.groupBy("host", "path").agg(F.max("entropy").alias("importance"), F.max("pages").alias("pages"))
    low = low.where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES))
    return low.groupBy("host").agg(F.collect_list("path").alias("branches"))  # the parts of one site's template


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    White space becomes single spaces, blocks are joined by one. Null and
    empty pages give an empty text. A page without a host in its URL is
    judged with the others of its kind. Repeated rows get equal results.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    source = pages.select(task_id("page_id"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    template = unimportant_branches(source.select("host", "html"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "html"):
            cuts = [frozenset(() if b is None else b) for b in batch["branches"]]
            text = [main_text(html, cut) if html else "" for html, cut in zip(batch["html"], cuts, strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text})

    # A host may hold a third of all pages, so its template is repeated for each part of them.
    parts = template.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = source.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    found = salted.join(parts.hint("shuffle_hash"), ["host", "salt"], "left").select("page_id", "url", "html", "branches")
    return found.mapInPandas(rows, "page_id long, url string, text string").withColumn("page_id", table_id("page_id")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
