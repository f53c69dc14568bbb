"""Main text of web pages, chosen by gradient-boosted trees over the nodes of the page.

Nodes are block elements and the runs of text between their tags. Each gets
log-odds of holding main text from its own tag and names, those around it, and
the lengths, links and density below it. The choice for the whole page is the
best one in which no node is kept whose parent is not.
"""

from __future__ import annotations

from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm import boosting
from servicelens.llm.arrow import map_columns
from servicelens.llm.layouts import LayoutWriter

TRAINING_PAGES = 500

#: Elements that are part of the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br label input "
    "annotation math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style head title template noscript svg annotation textarea select iframe canvas".split())
#: Elements that can stand in a head; all others end it, as its end tag may be left out.
HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that end an open element of the same group.
GROUPS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Elements beyond which an end tag left out is not looked for.
HOLDERS = frozenset("ul ol dl table tbody thead".split())
#: Tags and words in class, id and role that tell what an element is for.
SIGNS = (
    "article main content post entry story text body nav navigation navbar menu breadcrumb toc header masthead branding logo footer copyright "
    "colophon aside sidebar widget related popular recommended cookie notice consent banner alert popup modal gdpr ad advert advertisement "
    "sponsored sponsor promo form newsletter subscribe search login signup comment response discussion disqus reply share social tag meta"
).split()
TAGS = "run p h1 h2 h3 li ul table td blockquote div section button".split()

_SIGN_BITS = {sign: 1 << i for i, sign in enumerate(SIGNS)}
_GROUP_BYTES = 1 << 20


class _Page(HTMLParser):
    """Collects the nodes of a page in order; parents come before their children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.signs, self.texts, self.linked = [-1], ["html"], [0], [None], [0]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.counts: dict[str, int] = {"html": 1}
        self.run, self.hidden = -1, 0
        self.feed(html)
        self.close()

    def _node(self, tag: str, signs: int) -> int:
        self.parents.append(self.open[-1][1])
        self.tags.append(tag)
        self.signs.append(signs)
        self.texts.append([] if tag == "run" else None)
        self.linked.append(0)
        return len(self.tags) - 1

    def _close_to(self, tag: str) -> None:
        while len(self.open) > 1:
            name = self.open.pop()[0]
            self.counts[name] -= 1
            self.hidden -= name in HIDDEN
            if name not in INLINE:
                self.run = -1
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD or tag == "body" and self.counts.get("head"):
            self._close_to("head")
        if tag == "br":
            self.handle_data(" ")
        if tag in ("html", "body") or tag in VOID and tag in INLINE:
            return
        if tag not in INLINE:
            self.run = -1
            if self.counts.get("p"):
                self._close_to("p")
            for name, _ in reversed(self.open if tag in GROUPS else ()):
                if name in GROUPS[tag]:
                    self._close_to(name)
                    break
                if name in HOLDERS:
                    break
            if tag in VOID:
                return
            signs = _SIGN_BITS.get(tag, 0)
            for name, value in attrs:
                if value and name in ("class", "id", "role"):
                    for word in "".join(c if c.isalnum() else " " for c in value.lower()).split():
                        signs |= _SIGN_BITS.get(word) or _SIGN_BITS.get(word.removesuffix("s"), 0)
            node = self._node(tag, signs)
        else:
            node = self.open[-1][1]
        self.open.append((tag, node))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and self.counts.get(tag):
            self._close_to(tag)
        elif tag not in INLINE:
            self.run = -1

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._close_to("head")
        if self.hidden:
            return
        if self.run < 0:
            if data.isspace():
                return
            self.run = self._node("run", 0)
        self.texts[self.run].append(data)
        if self.counts.get("a"):
            self.linked[self.run] += len(data)

    def features(self) -> np.ndarray:
        size = len(self.tags)
        self.texts = [None if t is None else " ".join("".join(t).split()) for t in self.texts]
        chars = [len(t or "") for t in self.texts]
        marks = [0 if t is None else t.count(",") + t.count(".") for t in self.texts]
        linked, nodes, around, depth = self.linked[:], [1] * size, self.signs[:], [0] * size
        siblings, places, below = [0] * size, [0] * size, self.signs[:]
        for node in range(1, size):
            parent = self.parents[node]
            around[node] |= around[parent]
            depth[node] = depth[parent] + 1
            places[node] = siblings[parent]
            siblings[parent] += 1
        for node in range(size - 1, 0, -1):
            parent = self.parents[node]
            for sums in (chars, linked, nodes, marks):
                sums[parent] += sums[node]
            below[parent] |= below[node]
        parents = np.array(self.parents)
        parents[0] = 0
        chars, linked, nodes, marks, siblings = (np.array(x, float) for x in (chars, linked, nodes, marks, siblings))
        masks = np.array([self.signs, around, below], np.uint64)
        bits = (masks[:, :, None] >> np.arange(len(SIGNS), dtype=np.uint64)) & np.uint64(1)
        own = np.array([TAGS.index(tag) if tag in TAGS else len(TAGS) for tag in self.tags])
        kinds = np.arange(len(TAGS)) == own[:, None]
        numbers = [
            np.log1p(chars),
            np.log1p(chars[parents]),
            linked / np.maximum(chars, 1),
            linked[parents] / np.maximum(chars[parents], 1),
            chars / nodes,
            marks / np.maximum(chars, 1),
            chars / max(chars[0], 1),
            np.array(depth, float),
            siblings,
            siblings[parents],
            np.array(places) / np.maximum(siblings[parents], 1),
            chars / np.maximum(chars[parents], 1),
        ]
        return np.concatenate([np.stack(numbers, axis=1), kinds, kinds[parents], bits[0], bits[1], bits[2]], axis=1, dtype=np.float32)

    def chosen(self, odds: np.ndarray) -> str:
        """The text of the runs in the best choice that keeps no node without its parent."""
        gains = odds.tolist()
        for node in range(len(gains) - 1, 0, -1):
            gains[self.parents[node]] += max(gains[node], 0)
        kept = [True] * len(gains)
        for node in range(1, len(gains)):
            kept[node] = kept[self.parents[node]] and gains[node] > 0
        return " ".join(text for text, keep in zip(self.texts, kept) if text and keep)


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES) -> boosting.BoostedTrees:
    """Fit on made-up pages; a node is a case for yes if main text lies in it."""
    writer, features, targets = LayoutWriter(), [], []
    for _ in range(pages):
        page = _Page(writer.page())
        features.append(page.features())
        target = [float(bool(text) and text.startswith("M")) for text in page.texts]
        for node in range(len(target) - 1, 0, -1):
            target[page.parents[node]] = max(target[page.parents[node]], target[node])
        targets += target
    return boosting.fit(np.concatenate(features), np.array(targets))


def extract(pages: DataFrame, model: boosting.BoostedTrees | None = None) -> DataFrame:
    """Extract the main text of whole pages: `page_id`, `url`, `text`, one row per input row.

    References are decoded, white space within a block becomes one space, and
    blocks are joined by one space in page order. Null, empty and text-free
    pages give an empty text. Repeated rows are treated alike. Other columns
    are ignored.
    """
    model = model or train()
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))

    def work(ids, urls, html):
        texts, group, size = [], [], 0
        for row, value in enumerate(html, 1):
            source = value.as_py() or ""
            group.append(_Page(source))
            size += len(source)
            if size > _GROUP_BYTES or row == len(html):
                features = [page.features() for page in group]
                odds = np.split(model.predict(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                texts += [page.chosen(own) for page, own in zip(group, odds)]
                group, size = [], 0
        return {"page_id": ids, "url": urls, "text": texts}

    kind = rows.schema["page_id"].dataType.simpleString()
    return map_columns(rows, work, f"page_id {kind}, url string, text string")


def report(pages: DataFrame) -> DataFrame:
    """Main text and its length per page."""
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))
