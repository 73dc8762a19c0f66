"""Leaf text blocks of an HTML page, each with what is known of its place in the page."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements whose content is never read as text: those that hold no elements last until their own closing tag,
HIDDEN = "script|style|iframe|svg|textarea"
# the others end with the element around them at the latest, a select also at whatever can't be in one.
HIDING = frozenset("noscript object select template".split())
IN_SELECT = frozenset("option optgroup hr button selectedcontent".split())
# Elements that stand within a line of text; every other one begins and ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A self-closed svg is empty; the other hidden elements last until their closing tag even so.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    rf"|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z!?][^>]*(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: float
    within: int = 0


def read_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order.

    Character references are decoded and white space becomes single spaces. ``path``
    names the open elements with their classes and ids; ``linked`` is the share of the
    text that lies in links; blocks of the same number ``within`` share the element around their
    own. Unclosed elements end with the element around them, and markup cut off at the end of the page is dropped.
    """
    blocks, open_, numbers, parts, hidden, links, at = [], [], [0, 0], [], [], 0, 0

    def close_block() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, tuple(open_), min(1.0, links / len(text)), numbers[-2]))
        parts.clear()
        links = 0

    in_link = False
    for token in TOKEN.finditer(html):
        if token.start() > at and not hidden:
            text = html[at:token.start()]
            parts.append(unescape(text) if "&" in text else text)
            links += len(parts[-1]) if in_link else 0
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if hidden:
            if token[2] and name in hidden:
                while hidden.pop() != name:
                    pass
            elif not token[2] and (hidden[0] != "select" or name in IN_SELECT):
                if name not in VOID:
                    hidden.append(name)
            elif not token[2] or any(element.split(" ", 1)[0] == name for element in open_):
                hidden.clear()
            if hidden or name in HIDING:
                continue
        elif name in HIDING:
            if not token[2]:
                hidden.append(name)
            continue
        if name in INLINE:
            if name == "a":
                in_link = not token[2]
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = False
        if token[2]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k].split(" ", 1)[0] == name:
                    del open_[k:], numbers[k + 2:]
                    break
        elif name not in VOID:
            if name in ("p", "li") and open_ and open_[-1].split(" ", 1)[0] == name:
                open_.pop()
                numbers.pop()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])) if token[4] else ""
            open_.append(f"{name} {names.lower()}" if names else name)
            numbers.append(token.start() + 1)
    if not hidden:
        parts.append(unescape(html[at:]))
    close_block()
    return blocks
