"""Made-up web pages whose main text is known, for fitting the main-text model.

A page is an article among the usual surroundings, each under varying tags and
names. The words mean nothing: the model sees only layout, lengths and names.
"""

from __future__ import annotations

import random

#: Surroundings: tags they come in, names they go by, and how their text is laid out.
SURROUNDINGS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "navigation", "breadcrumb", "topbar", "toc", ""], "links"),
    "header": (["header", "div"], ["header", "masthead", "site header", "branding", "logo", ""], "mixed"),
    "footer": (["footer", "div"], ["footer", "copyright", "site footer", "colophon", ""], "short"),
    "sidebar": (["aside", "div"], ["sidebar", "widget", "related", "popular", "recommended", ""], "links"),
    "notice": (["div", "section", "p"], ["cookie notice", "notice", "consent", "banner", "alert", "popup", "modal", "gdpr"], "short"),
    "advert": (["div", "aside", "p", "section"], ["ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo"], "short"),
    "form": (["form", "div"], ["newsletter", "subscribe", "search", "login", "signup", "contact form"], "form"),
    "comments": (["section", "div", "ol"], ["comments", "comment list", "responses", "discussion", "disqus", "replies"], "prose"),
    "share": (["div", "ul"], ["share", "social", "tags", "author meta"], "links"),
}
ARTICLE_TAGS = ["article", "article", "main", "div", "section"]
ARTICLE_NAMES = ["", "", "content", "post", "entry content", "article body", "story", "main", "text"]


class LayoutWriter:
    """Writes pages; main text is made of words that start with M, all else of words that start with x."""

    def __init__(self, seed: int = 0):
        self.pick = random.Random(seed)

    def _words(self, low: int, high: int, main: bool = False) -> str:
        words = ["".join(self.pick.choices("aeiourstln", k=self.pick.randint(1, 9))) for _ in range(self.pick.randint(low, high))]
        text = " ".join(("M" if main else "x") + word + self.pick.choice(["", "", "", "", ",", "."]) for word in words)
        return text + self.pick.choice(["", ".", "."])

    def _named(self, tag: str, name: str, inner: str) -> str:
        attribute = self.pick.choice(["class", "class", "id"])
        named = f' {attribute}="{name.replace(" ", self.pick.choice(["-", " ", "_"]))}"' if name else ""
        return f"<{tag}{named}>{inner}</{tag}>"

    def _surrounding(self, kind: str) -> str:
        tags, names, style = SURROUNDINGS[kind]
        tag, name = self.pick.choice(tags), self.pick.choice(names)
        if tag in ("div", "section", "p", "ol", "ul") and not name:
            name = kind
        if style == "links":
            items = "".join(f'<li><a href="#">{self._words(1, 5)}</a></li>' for _ in range(self.pick.randint(2, 9)))
            inner = items if tag == "ul" else self.pick.choice([f"<ul>{items}</ul>", f"<h3>{self._words(1, 4)}</h3><ul>{items}</ul>"])
        elif style == "form":
            inner = f"<p>{self._words(2, 20)}</p><label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        elif style == "prose":
            each = "li" if tag == "ol" else "div"
            inner = "".join(f'<{each} class="comment"><b>{self._words(1, 2)}</b><p>{self._words(3, 60)}</p></{each}>' for _ in range(self.pick.randint(1, 6)))
        elif style == "mixed":
            inner = f'<a href="#">{self._words(1, 3)}</a>' + self.pick.choice(["", f"<p>{self._words(2, 9)}</p>", f"<h1>{self._words(1, 4)}</h1>"])
        else:
            inner = self.pick.choice([self._words(1, 40), f"<p>{self._words(3, 30)}</p>" if tag != "p" else self._words(3, 30)])
        return self._named(tag, name, inner)

    def _article(self) -> str:
        parts = [f"<h1>{self._words(2, 12, True)}</h1>"] if self.pick.random() < 0.8 else []
        if parts and self.pick.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self.pick.choice([0, 1, 2, 4, 8, 15])):
            text = self._words(1, self.pick.choice([3, 12, 60, 200]), True)
            kind = self.pick.random()
            if kind < 0.7:
                parts.append(f"<p>{text}</p>" if kind < 0.5 else f'<p><b>{text}<br>')
            elif kind < 0.78:
                parts.append(f"<h2>{text[:60]}</h2>")
            elif kind < 0.86:
                parts.append(f"<ul><li>{text}</li><li>{self._words(1, 12, True)}</li></ul>")
            elif kind < 0.93:
                parts.append(f'<blockquote><p>{text} <a href="#">{self._words(1, 4, True)}</a></p></blockquote>')
            else:
                parts.append(f"<table><tr><td>{text}</td><td>{self._words(1, 4, True)}</td></tr></table>")
        if self.pick.random() < 0.3:
            parts.insert(self.pick.randint(0, len(parts)), self._surrounding(self.pick.choice(["advert", "share", "form", "notice", "sidebar"])))
        if not any("M" in part for part in parts):
            parts.append(self._words(1, 40, True))
        tag, name = self.pick.choice(ARTICLE_TAGS), self.pick.choice(ARTICLE_NAMES)
        return self._named(tag, name or ("" if tag in ("article", "main") else "content"), "".join(parts))

    def page(self) -> str:
        before = [self._surrounding(kind) for kind in ("notice", "header", "menu", "advert", "form", "sidebar") if self.pick.random() < 0.4]
        after = [self._surrounding(kind) for kind in ("share", "sidebar", "advert", "comments", "form", "notice", "footer") if self.pick.random() < 0.4]
        body = "".join([*before, self._article(), *after])
        if self.pick.random() < 0.4:
            body = self._named("div", self.pick.choice(["page", "wrapper", "container", "site"]), body)
        return f"<html><head><title>{self._words(1, 9)}</title></head><body>{body}</body></html>"
