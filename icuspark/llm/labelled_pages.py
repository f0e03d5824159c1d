"""Labelled web pages to learn main-text extraction from.

A page is labelled by the attribute ``data-main`` on its elements: ``1`` where
the article's text is, ``0`` where something else stands inside it.  Text takes
the label of the innermost such element, and none means ``0``.

:func:`made_up_pages` composes pages of the parts that sites consist of.  Wrapper
elements and their names are drawn for each part, some without a name, so that
neither names nor elements nor the texts alone tell the parts apart.
"""

from __future__ import annotations

import random

# Elements and class or id names that wrap each part of a page.
WRAPPERS = {
    "menu": (["nav", "nav", "div", "ul", "header"],
             ["nav", "navbar", "menu", "main-menu", "site-navigation", "breadcrumbs", "topbar", "toc", "tabs", "links"]),
    "header": (["header", "header", "div"],
               ["header", "site-header", "masthead", "banner", "page-header", "branding", "logo", "top"]),
    "notice": (["div", "div", "section", "aside"],
               ["cookie-notice", "cookie-banner", "consent", "gdpr", "alert", "notice", "popup", "modal", "newsletter",
                "subscribe", "paywall", "disclaimer", "message"]),
    "advert": (["div", "div", "aside", "section", "ins"],
               ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "adsbygoogle", "banner-ad", "sponsor"]),
    "article": (["article", "article", "main", "div", "div", "section", "td"],
                ["article", "content", "main", "post", "entry-content", "article-body", "story", "post-content", "text",
                 "page-content", "body-text", "blog-post", "main-content", "entry"]),
    "sidebar": (["aside", "aside", "div", "section"],
                ["sidebar", "side", "widget", "widget-area", "right-column", "secondary", "rail", "complementary"]),
    "related": (["div", "section", "aside", "ul"],
                ["related", "related-posts", "recommended", "more-stories", "read-more", "popular", "trending", "tags",
                 "share", "social", "share-buttons", "pagination", "author-bio"]),
    "form": (["form", "form", "div"],
             ["search", "search-form", "login", "signup", "contact-form", "subscribe-form", "poll", "form"]),
    "comments": (["div", "div", "section", "ol", "ul"],
                 ["comments", "comment-list", "comment", "responses", "replies", "disqus_thread", "discussion",
                  "reader-comments", "comments-area", "user-comments", "feedback", "respond"]),
    "footer": (["footer", "footer", "div"],
               ["footer", "site-footer", "colophon", "copyright", "legal", "bottom", "footer-links", "imprint"]),
}
BEFORE = ["notice", "header", "menu", "form", "advert", "menu", "sidebar"]
INSIDE = ["advert", "related", "form", "notice", "menu"]
AFTER = ["related", "comments", "form", "sidebar", "advert", "notice", "footer"]


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.known = ["".join(self.draw.choices("etaoinshrdlu", k=self.draw.randint(1, 9))) for _ in range(500)]

    def words(self, least: int, most: int) -> str:
        return " ".join(self.draw.choices(self.known, k=self.draw.randint(least, most))).capitalize()

    def prose(self, least: int, most: int) -> str:
        out, n = [], self.draw.randint(least, most)
        if self.draw.random() < 0.12:  # lists, tables in plain text and other text without sentences
            return self.words(n, n).replace(" ", self.draw.choice([" ", " | ", "% ", ", "]))
        while n > 0:
            size = min(n, self.draw.randint(3, 22))
            out.append(self.words(size, size).replace(" ", ", ", self.draw.random() < 0.4) + self.draw.choice("....?!"))
            n -= size
        return " ".join(out)

    def link(self, least: int = 1, most: int = 3) -> str:
        return f'<a href="/{self.draw.randint(0, 999)}">{self.words(least, most)}</a>'

    def wrap(self, part: str, inner: str, label: int | None = None) -> str:
        tags, names = WRAPPERS[part]
        tag, name = self.draw.choice(tags), self.draw.choice(names)
        kind = self.draw.choice(["class", "class", "id"])
        named = "" if self.draw.random() < (0.1 if tag == "div" else 0.4) else f' {kind}="{name}"'
        main = "" if label is None else f' data-main="{label}"'
        return f"<{tag}{named}{main}>{inner}</{tag}>"

    def list_of(self, items: list[str]) -> str:
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"

    def short_part(self, part: str) -> str:
        """What stands in a part other than the article."""
        draw, n = self.draw, self.draw.randint(1, 7)
        if draw.random() < 0.3:
            inner = draw.choice([self.prose(2, 60), f"<p>{self.prose(2, 60)}</p>", f"&copy; {self.words(1, 2)} &middot; {self.prose(2, 20)}"])
        elif part == "comments":
            said = [f"<{t}>{self.words(1, 2)}</{t}><p>{self.prose(2, 70)}</p>" for t in draw.choices(["b", "h4", "cite", "div"], k=n)]
            if draw.random() < 0.2:
                said = [f"<article>{s}</article>" for s in said]
            inner = draw.choice([f"<h3>{self.words(1, 3)}</h3>", ""]) + draw.choice([self.list_of(said), "".join(
                f'<div class="{draw.choice(["comment", "reply", "comment-body"])}">{s}</div>' for s in said), "".join(said)])
        elif part == "form":
            inner = f'<label>{self.words(1, 4)}</label><input name="q"><button>{self.words(1, 2)}</button>'
        elif part == "footer":
            inner = draw.choice(["&copy; ", "© 2020 ", ""]) + self.words(2, 12) + draw.choice(["", self.list_of([self.link() for _ in range(n)])])
        elif part in ("notice", "advert"):
            inner = draw.choice([self.prose(3, 30), f"<p>{self.prose(3, 40)}</p>", f"<p>{self.words(2, 8)} {self.link()}</p>"])
        elif part == "header":
            inner = draw.choice([f"<h1>{self.words(1, 4)}</h1>", self.link(), f"<div>{self.words(1, 3)}</div><p>{self.words(2, 8)}</p>"])
        elif part == "sidebar":
            inner = f"<h3>{self.words(1, 3)}</h3>" + draw.choice([self.list_of([self.link(1, 9) for _ in range(n)]), f"<p>{self.prose(4, 50)}</p>"])
        else:
            links = [self.link(1, 9 if part == "related" else 2) for _ in range(n)]
            inner = draw.choice([self.list_of(links), " | ".join(links), "".join(f"<div>{i}</div>" for i in links)])
        return inner

    def other(self, parts: list[str], share: float, label: int | None = None) -> str:
        return "".join(self.wrap(p, self.short_part(p), label) for p in parts if self.draw.random() < share)

    def article(self) -> str:
        draw, out = self.draw, []
        if draw.random() < 0.8:
            out.append(f"<h1>{self.words(1, 12)}</h1>")
        for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 12])):
            text = self.prose(1, draw.choice([6, 40, 150]))
            out.append(draw.choice([f"<p>{text}</p>"] * 7 + [
                f"<p><b>{text}<br><p>{self.prose(1, 40)}</p>", f"<h2>{self.words(1, 7)}</h2><p>{text}</p>",
                f"<blockquote>{text}</blockquote>", self.list_of([self.prose(1, 15) for _ in range(3)]),
                f"<p>{text} {self.link()} {self.prose(1, 20)}</p>", f"<div>{text}</div>", f"<pre>{self.words(3, 30)}</pre>",
                f"<table><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>",
                f"<figure><img src=x><figcaption>{self.words(2, 12)}</figcaption></figure>"]))
            if draw.random() < 0.2:
                out.append(self.other([draw.choice(INSIDE)], 1, 0))
        if draw.random() < 0.25:
            out.append(self.other(["related", "comments"], 0.6, 0))
        return "".join(out)

    def page(self) -> str:
        body = self.other(BEFORE, 0.4) + self.wrap("article", self.article(), 1) + self.other(AFTER, 0.45)
        if self.draw.random() < 0.3:
            body = f'<div class="{self.draw.choice(["wrapper", "container", "page", "content", "main", "site"])}">{body}</div>'
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"


def made_up_pages(n: int = 1000, seed: int = 1) -> list[str]:
    """``n`` labelled pages in made-up words; the same for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(n)]
