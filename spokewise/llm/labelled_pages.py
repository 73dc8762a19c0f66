"""Labelled web pages to learn from: composed layouts whose main text is known."""

from __future__ import annotations

import random
from collections.abc import Iterator

# Elements around the main text, outermost first; "." precedes a class and "#" an id.
ARTICLES = ["article", "main article", "main", "div.content", "div#content article.post", "div.post-body",
            "section.story", "div.entry-content", "div#main div.text", "article.article-body", "div.article", "div div"]
# What surrounds or interrupts an article: elements, item element, fewest and most words in an item, share of items that are links.
BEFORE = [("nav ul", "li", 1, 3, 1.0), ("div.menu ul", "li", 1, 3, 1.0), ("header", "h1", 1, 6, 0.3), ("header", "p", 1, 12, 0.2),
          ("div#header", "div", 1, 8, 0.3), ("div.breadcrumbs", "span", 1, 5, 1.0), ("div.cookie-notice", "p", 1, 30, 0.2),
          ("div.banner", "p", 1, 15, 0.3), ("div.notice", "p", 1, 25, 0.1), ("div.ad", "p", 1, 20, 0.2), ("div.ad", "", 1, 20, 0.2),
          ("form.search", "label", 1, 3, 0.0), ("div.alert", "", 1, 20, 0.1), ("div.advert", "", 1, 20, 0.4), ("div", "div", 1, 3, 1.0),
          ("div.consent", "p", 5, 40, 0.2), ("div.privacy", "p", 5, 40, 0.2), ("div", "", 1, 3, 1.0)]
INSIDE = [("div.ad", "", 1, 20, 0.2), ("div.advertisement", "p", 1, 20, 0.4), ("aside", "p", 1, 40, 0.3), ("div.share", "span", 1, 3, 1.0),
          ("form.newsletter", "p", 1, 20, 0.0), ("div.related ul", "li", 1, 10, 1.0), ("div.sponsored", "p", 1, 30, 0.3),
          ("div.promo", "p", 1, 30, 0.3), ("div.widget", "p", 1, 30, 0.3)]
AFTER = [("aside", "p", 1, 40, 0.2), ("aside.sidebar ul", "li", 1, 8, 0.9), ("div.sidebar", "p", 1, 40, 0.3), ("div.widget", "p", 1, 40, 0.3),
         ("section.comments", "p", 1, 60, 0.0), ("div#comments div.comment", "p", 1, 60, 0.0), ("ol.commentlist", "li", 1, 60, 0.1),
         ("div.discussion div.reply", "p", 1, 60, 0.0), ("div.respond", "p", 1, 60, 0.0), ("ul.thread", "li", 1, 60, 0.0),
         ("form", "label", 1, 4, 0.0), ("form.subscribe", "p", 1, 20, 0.0), ("div.related", "li", 1, 10, 1.0), ("div.ad", "p", 1, 20, 0.2),
         ("div.promo", "p", 1, 30, 0.3), ("footer", "p", 1, 25, 0.2), ("footer", "", 1, 25, 0.2), ("div.footer", "p", 1, 25, 0.3),
         ("div#footer", "", 1, 25, 0.2), ("div", "div", 1, 3, 1.0)]


def labelled_pages(count: int = 900, seed: int = 11) -> Iterator[tuple[str, str]]:
    """(html, main text) of ``count`` pages.

    The words are arbitrary, so only layout and form can be learned. On a third of the pages the classes and ids are
    arbitrary too, so that the layout alone has to tell the text apart.
    """
    rng = random.Random(seed)
    renamed: dict[str, str] | None = None

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9)))

    def words(least: int, most: int) -> str:
        return " ".join(word() for _ in range(rng.randint(least, most))).capitalize() + rng.choice(["", ".", ".", ".", "!", " |", " ©"])

    def wrap(path: str, inner: str) -> str:
        for element in reversed(path.split()):
            tag, _, name = element.replace("#", ".").partition(".")
            kind = "id" if "#" in element else "class"
            if name and renamed is not None:
                name = renamed.setdefault(name, word())
            inner = f'<{tag} {kind}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"
        return inner

    def boilerplate(kind: tuple[str, str, int, int, float]) -> str:
        path, item, least, most, linked = kind
        texts = [words(least, most) for _ in range(rng.randint(1, 6) if item else 1)]
        texts = [f'<a href="/{len(text)}">{text}</a>' if rng.random() < linked else text for text in texts]
        return wrap(path, "".join(f"<{item}>{text}</{item}>" if item else text for text in texts))

    for _ in range(count):
        renamed = {} if rng.random() < 0.33 else None
        main, body = [], ""
        title, own_header = rng.random() < 0.8, rng.random() < 0.2
        blocks = rng.randint(1 if renamed is None else 3, 14)
        if renamed is None and rng.random() < 0.06:
            # A text without any element of its own, which can be as short as a sign.
            main, blocks = [rng.choice([words(1, 40), word(), rng.choice("xyz?!")])], 0
            body = main[0]
        for k in range(blocks):
            text = words(1, rng.choice([4, 20, 80, 200])) if k != 1 or renamed is None else words(60, 200)
            tag = "h1" if not k and title else rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            block = f"<{tag}>{text}</{tag}>" if rng.random() < 0.9 else f"<{tag}><a href='/x'>{text}</a></{tag}>"
            body += f"<header>{block}</header>" if not k and title and own_header else block
            main.append(text)
            if rng.random() < 0.06:
                body += boilerplate(rng.choice(INSIDE))
        if own_header and rng.random() < 0.5:
            body += boilerplate(("footer", "p", 1, 12, 0.4))
        before = "".join(boilerplate(kind) for kind in rng.sample(BEFORE, rng.randint(0, 5)))
        after = "".join(boilerplate(kind) for kind in rng.sample(AFTER, rng.randint(0, 5)))
        if rng.random() < 0.3:
            after += wrap(rng.choice(["div", "footer", "p", "div.legal"]), f"© {rng.randint(1990, 2040)} {words(1, 6)}")
        head = rng.choice(["", words(1, 8), *[f"<title>{main[0]}</title>"] * 3, f"<title>{main[0]} | {words(1, 3)}</title>"])
        head = head if head.startswith("<") or not head else f"<title>{head}</title>"
        yield (f"<html><head>{head}</head><body>{before}{wrap(rng.choice(ARTICLES), body)}{after}</body></html>",
               "\n".join(main))
