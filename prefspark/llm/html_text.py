"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin a block of text of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table
tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset("""audio button canvas datalist head iframe input noscript object script select style svg template
textarea title video""".split())
#: Elements that surround an article, unless it turns out to be inside.
ASIDE = frozenset("aside dialog fieldset footer form menu nav".split())
#: Those that hold no article even if they are all there is.
MENUS = frozenset("footer menu nav".split())
#: Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice notices notification
pagination popup promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget complementary contentinfo search""".split())
#: Those of them for what readers write, which may be longer than the article.
READERS = frozenset("comment comments disqus replies respond".split())
#: Start tags that end an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("ul ol dl table".split())
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


class _Page(HTMLParser):
    """Blocks of a page, each with its parent, its texts and its counts of tags and links.

    Elements whose name or class marks the surroundings of an article are left
    out, but for those numbered in ``spared``.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self._spared, self._number, self._seen = spared, 0, 0
        #: Open and closed elements that were left out: text and articles before them, later inside them.
        self._doubtful: dict[int, list[int]] = {}
        self._articles = 0
        self._marks: list[int] = [0]
        self.parents, self.names, self.tags, self.links = [-1], ["body"], [1], [0]
        self.texts: list[tuple[int, int, str, bool]] = []
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self._run = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._run += 1
            self._end({"p"}, BLOCKS - {"p"})
        if tag in _CLOSES:
            self._end(_CLOSES[tag], _LISTS)
        _, block, skipped, linked = self._open[-1]
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            self.tags[block] += not skipped
            return
        self._number += 1
        doubtful = 0
        if tag in SKIPPED:
            skipped = True
        elif tag not in ("html", "body"):
            said = {w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in _NAME.findall(v)}
            inside = any(name in ("article", "main") for name, *_ in self._open)
            around = said & AROUND - ({"header"} if inside else set())
            self._articles += tag in ("article", "main") and "comment" not in said
            if tag in ASIDE or tag == "header" and not inside or bool(
                    around) and tag not in ("article", "main") or "comment" in said:
                doubtful = self._number
                if doubtful not in self._spared:
                    skipped = True
                self._doubtful[doubtful] = [self._seen, self._articles, tag in MENUS or bool(said & READERS)]
        if not skipped:
            if tag in BLOCKS and tag not in ("html", "body"):
                self.parents.append(block)
                self.names.append(tag)
                self.tags.append(1)
                self.links.append(0)
                block = len(self.parents) - 1
            else:
                self.tags[block] += 1
                self.links[block] += tag == "a"
        self._open.append((tag, block, skipped, linked or tag == "a"))
        self._marks.append(-1 if tag in SKIPPED or self._marks[-1] < 0 else doubtful)

    def _end(self, names: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        """Close the nearest open element of ``names`` unless one of ``stop`` is nearer."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in names:
                self._leave(i)
                return
            if self._open[i][0] in stop:
                return

    def _leave(self, i: int) -> None:
        """Close the open elements from place ``i`` on."""
        for number in self._marks[i:]:
            if number > 0:
                found = self._doubtful[number]
                found[0], found[1] = self._seen - found[0], self._articles - found[1]
        del self._open[i:], self._marks[i:]

    def around_article(self) -> frozenset[int]:
        """Elements that were left out though the article seems to be inside.

        They hold an article element, or on a page without one more than half of
        the text, and are neither menus nor for readers' comments. To be called
        at the page's end.
        """
        self._leave(1)
        return frozenset(number for number, (seen, articles, never) in self._doubtful.items()
                         if not never and (articles or not self._articles and 2 * seen > self._seen))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._run += 1
        if tag not in ("html", "body"):
            self._end({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        _, block, skipped, linked = self._open[-1]
        if self._marks[-1] >= 0:
            self._seen += len(data) - data.count(" ")
        if not skipped:
            self.texts.append((block, self._run, data, linked))


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line.

    Each block's density is its characters per tag, raised where few characters
    and tags belong to links. The block whose children's densities sum highest
    holds the article, widened to the ``article`` or ``main`` element around it.
    Without one it is widened to its parent for as long as that has as much text
    again beside it, in parts at least as dense as the thinnest block between the
    body and it. Where that ends, only sections like it are added: blocks of the
    same element that are at least half as dense.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    if spared := page.around_article():
        page = _Page(spared)
        page.feed(html)
        page.close()
    size = len(page.parents)
    chars, linked, tags, links = [0] * size, [0] * size, page.tags[:], page.links[:]
    for block, _, data, in_link in page.texts:
        count = len("".join(data.split()))
        chars[block] += count
        linked[block] += count * in_link
    own = chars[:]
    for i in range(size - 1, 0, -1):
        for counts in (chars, linked, tags, links):
            counts[page.parents[i]] += counts[i]
    if not chars[0]:
        return ""

    def density(c: int, lc: int, t: int, lt: int) -> float:
        spread = log(e + c * lc / max(1, c - lc) + c * linked[0] / chars[0])
        return c / t * log(1 + c / max(1, lc) * t / max(1, lt)) / spread if c else 0.0

    dense = [density(*x) for x in zip(chars, linked, tags, links, strict=True)]
    sums = [density(c, 0, 1, 0) if c else 0.0 for c in own]
    for i in range(1, size):
        sums[page.parents[i]] += dense[i]
    best = max(range(size), key=lambda i: (sums[i], -i))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    least = min(dense[i] for i in path)
    named = [i for i in path if page.names[i] in ("article", "main")]
    parts = {named[-1] if named else best}
    for child, i in zip(path, path[1:], strict=False) if not named else ():
        beside = [j for j in range(1, size) if page.parents[j] == i and j != child
                  and dense[j] >= least and 2 * linked[j] < chars[j]]
        if sum(chars[j] for j in beside) >= chars[child]:
            parts = {i}
        elif chars[i] > chars[child]:
            parts.update(j for j in beside if page.names[j] == page.names[child] and 2 * dense[j] >= dense[child])
            break
    inside = [False] * size
    for i in range(size):
        inside[i] = i in parts or i > 0 and inside[page.parents[i]]
    blocks, last = [], None
    for block, run, data, _ in page.texts:
        if inside[block]:
            if (block, run) != last:
                blocks.append([])
                last = (block, run)
            blocks[-1].append(data)
    joined = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n\n".join(text for text in joined if text)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Pages with the columns ``text`` and ``n_chars`` for their main text instead of the html.

    A null or empty page, and one without text outside menus and the like, gets
    an empty text. Rows are handled one by one, so repeated rows stay.
    """
    extract = F.pandas_udf(lambda s: pd.Series([main_text(h) for h in s], dtype=object), "string")
    others = [pages[c] for c in pages.columns if c not in (html, "text", "n_chars")]
    return pages.select(*others, extract(pages[html]).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
