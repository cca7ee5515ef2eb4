"""Main text of web pages, with containers agreed on by the pages of a host.

Each page scores its containers (elements that hold blocks of text) and votes
for the best one under its generalised path: tags and classes from the body
down, digits removed. Spark adds up the votes of each host. Every page is then
read again, taking the text of the containers on its host's winning path and
the parts of the article beside them; a page without that path uses its own
best container.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.stages import keep

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that can be the page's main container.
CONTAINERS = frozenset("article blockquote body center div html main section table tbody td tr".split())
#: Elements that hold an article's text.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote li dd td".split())
#: Elements whose text is never part of the article.
OUTSIDE = frozenset("aside button dialog footer form header menu nav".split())
#: Elements whose content is not text at all.
RAW = "script|style|noscript|template|textarea|select|svg|iframe|object|title"
#: Words in a class, id or role that mark what surrounds an article. Everyday words, as in share-price or
#: social-policy, do so only at the end of a name or before a word for a part of a page.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|disclaimer|footer|footnav|gdpr|"
    r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|pagination|popup|replies|sharing|sidebar|signup|sponsor\w*|subscribe|toolbar|"
    r"widgets?)(?=$|[\s_-]|\d)|(?:notices?|promo\w*|related|reply|responses|share|social)(?=$|\s|\d|[_-](?:area|articles?|bar|blocks?|box|buttons?|"
    r"container|content|form|icons?|inner|items?|links?|list|media|news|panel|posts?|section|share|stories|tools|wrap|wrapper)(?:$|[\s_-]|\d)))", re.I)
#: Class names that tell of such a part, but stand at the elements around it: has-sidebar, comments-open.
STATE = re.compile(r"(?:^|[_-])(?:has|no|with|without|hide|show)[_-]|[_-](?:open|closed|enabled|disabled)$", re.I)
#: What an opening tag closes if it is still open, and the elements that protect it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^<>"'/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>|"""
    rf"""<({RAW})\b(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)|"""
    r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>""", re.I | re.S)
NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Page:
    """A page's elements and blocks of text, in order."""

    def __init__(self, html: str):
        self.parent, self.tag, self.path, self.marked = [-1], [""], [""], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.text: list[str] = []
        self.linked, self.in_link, self.link_at, self.here = 0, False, 0, 0
        at = 0
        for m in PIECE.finditer(html):
            if m.start() > at:
                self.add(html[at:m.start()])
            at = m.end()
            if m[3]:
                self.meet(m[3].lower(), bool(m[2]), m[4])
        self.add(html[at:])
        self.end_block()
        self.unmark_wrappers()
        self.outside = self.inherited(self.marked)

    def add(self, text: str) -> None:
        if self.in_link:
            self.linked += len(text.strip())
        self.text.append(text)

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            self.blocks.append((self.here, text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def meet(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link, self.link_at = not closing, self.here
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if closing:
                self.leave({tag}, {"td", "th", "table"} - {tag} if tag in ("p", "li") else set())
                return
            self.leave({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self.leave(CLOSES[tag], SCOPES[tag])
            if tag != "hr":
                self.enter(tag, attributes)

    def enter(self, tag: str, attributes: str) -> None:
        names = {k.lower(): a or b or c for k, a, b, c in NAMED.findall(attributes)} if attributes else {}
        kind = ".".join(sorted(set(re.sub(r"\d+", "", names.get("class", "")).lower().split())))
        marked = tag not in ("html", "body", "article", "main") and any(
            AROUND.search(v) and any(AROUND.search(w) and not STATE.search(w) for w in v.split()) for v in names.values())
        self.parent.append(self.here)
        self.tag.append(tag)
        self.path.append(f"{self.path[self.here]}/{tag}{'.' + kind if kind else ''}")
        self.marked.append(tag in OUTSIDE or marked)
        self.here = len(self.parent) - 1

    def leave(self, tags: set[str], scopes: set[str] | frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``scopes`` is nearer."""
        at = self.here
        while at > 0 and self.tag[at] not in tags:
            if self.tag[at] in scopes:
                return
            at = self.parent[at]
        if at > 0:
            self.here = self.parent[at]
            if self.here < self.link_at:  # a link ends with the element that it began in
                self.in_link = False

    def inherited(self, flags: list[bool]) -> list[bool]:
        """For each element whether it or one around it has the flag."""
        out = flags[:1]
        for at in range(1, len(flags)):  # parents come first
            out.append(flags[at] or out[self.parent[at]])
        return out

    def unmark_wrappers(self) -> None:
        """Unmark elements around the whole article, such as a form around the page.

        They hold most of the unlinked text, and the page's title or main
        element, or nearly no text is left without them. Comments that are
        longer than their article stay marked.
        """
        held = [0] * len(self.tag)
        for at, text, linked in self.blocks:
            held[at] += len(text) - linked
        own = held[:]
        for at in range(len(held) - 1, 0, -1):
            held[self.parent[at]] += held[at]
        wide = [at for at in range(1, len(held)) if self.marked[at] and 2 * held[at] > held[0]]
        if wide:
            heads = {self.tag.index(t) for t in ("h1", "main") if t in self.tag}
            for at in list(heads):
                while at > 0:
                    at = self.parent[at]
                    heads.add(at)
            for at in wide:
                left = sum(n for n, out in zip(own, self.inherited(self.marked), strict=True) if not out)
                self.marked[at] = at not in heads and 100 * left >= held[at]

    def container(self, at: int) -> int:
        while at > 0 and self.tag[at] not in CONTAINERS:
            at = self.parent[at]
        return at

    def best(self) -> tuple[str, float]:
        """Path and score of the container with most unlinked text near it."""
        scores: dict[int, float] = {}
        for at, text, linked in self.blocks:
            if not self.outside[at]:
                own = len(text) - 2 * linked
                near = self.container(at)
                scores[near] = scores.get(near, 0) + own
                if near > 0:
                    far = self.container(self.parent[near])
                    scores[far] = scores.get(far, 0) + own / 2
        paths: dict[str, float] = {}
        for at, score in scores.items():
            paths[self.path[at]] = paths.get(self.path[at], 0) + score
        path = max(paths, key=lambda p: (paths[p], p), default="")
        return path, paths.get(path, 0.0)

    def with_parts(self, chosen: list[bool]) -> list[bool]:
        """For each element whether it is in a chosen one, or in a part of the same article beside it.

        Such parts branch off from the elements around the chosen ones. Within
        an article element all belong to it that are not mostly links, where
        its title never counts as a link; elsewhere those that have headings,
        paragraphs or long texts, and few links.
        """
        inside, whole = self.inherited(chosen), self.inherited([t == "article" for t in self.tag])
        around = [False] * len(chosen)
        for at, _, _ in self.blocks:
            around[at] = around[at] or inside[at] and not self.outside[at]
        for at in range(len(chosen) - 1, 0, -1):
            around[self.parent[at]] = around[self.parent[at]] or around[at]
        around = [a and not i for a, i in zip(around, inside, strict=True)]
        branch = [0]
        for at in range(1, len(chosen)):
            branch.append(at if around[at] or around[self.parent[at]] else branch[self.parent[at]])
        title = next((at for at, _, _ in self.blocks if whole[at] and self.tag[at] in ("h1", "h2")), 0)
        sizes: dict[int, list[int]] = {}
        for at, text, linked in self.blocks:
            if not inside[at] and not self.outside[at]:
                size = sizes.setdefault(branch[at], [0, 0, 0])
                size[0] += len(text)
                size[1] += 0 if at == title else linked
                size[2] += self.tag[at] in PROSE or len(text) >= 80
        taken = set()
        for at, (size, linked, prose) in sizes.items():
            if 2 * linked <= size if whole[at if around[at] else self.parent[at]] else prose and 5 * linked <= size:
                taken.add(at)
        return [i or b in taken for i, b in zip(inside, branch, strict=True)]

    def main_text(self, path: str | None) -> str:
        """Text of the containers on ``path``, or on the page's own best path if it has none."""
        if path is None or path not in self.path:
            path = self.best()[0]
        inside = self.with_parts([p == path for p in self.path])
        return "\n".join(text for at, text, _ in self.blocks if inside[at] and not self.outside[at])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; '' for null and for texts that are no URL."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The winning container path of each host: ``host, path``. Ties go to the later path."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(h.as_py() or "").best() for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["host", "path", "score"])

    # A page's vote grows with its text, but one long page can't outvote many.
    weight = F.log1p(F.greatest("score", F.lit(0.0)))
    votes = pages.select(host_of(F.col(url)).alias("host"), html).mapInArrow(vote, "host string, path string, score double")
    return (
        votes.where((F.col("path") != "") & (F.col("host") != "")).groupBy("host", "path").agg(F.sum(weight).alias("votes"))
        .groupBy("host").agg(F.max(F.struct(F.round("votes", 6), "path")).alias("best")).select("host", "best.path")
    )


def extract(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Replace ``html`` by the page's main ``text``: blocks in page order, one line each.

    White space inside a block becomes one space and character references are
    decoded. Header elements are left out, also an article's own. Null and
    empty pages give ''. Pages without a host use their own
    best container. Other columns stay; one named like the result is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    winners = keep(host_paths(pages, url, html)).select(F.col("host").alias("__host"), F.col("path").alias("__path"))
    joined = pages.join(winners, host_of(F.col(url)) == F.col("__host"), "left").select(*kept, html, "__path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, paths = batch.column(len(kept)), batch.column(len(kept) + 1)
            texts = [Page(h.as_py() or "").main_text(p.as_py()) for h, p in zip(bodies, paths, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], [*kept, text])

    return joined.mapInArrow(read, T.StructType([*[pages.schema[c] for c in kept], T.StructField(text, T.StringType())]))
