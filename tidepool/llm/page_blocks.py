"""Cut web pages into blocks of text, each with the elements that it lies in."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option
    p pre section select summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is no text of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements that end an open one of the same group, unless a list or table of their own lies between.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"),
            "td": ("td", "th"), "th": ("td", "th")}
OWNERS = frozenset("dl menu ol select table ul".split())
# Elements nested deeper than this count as part of the one around them.
MAX_DEPTH = 512

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")
_NAME = re.compile(r"[a-z]+|[A-Z]+[a-z]*")
_HIDDEN = re.compile(r"display\s*:\s*none")


class Block(NamedTuple):
    text: str
    link_chars: int
    inside: frozenset[str]
    tag: str


def element_signs(tag: str, attributes: str) -> set[str]:
    """What tells the purpose of an element: its tag, and the words in its class, id and role."""
    signs = {f"<{tag}>"}
    for name, *values in _ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        value = "".join(values)
        if name.lower() in ("class", "id", "role"):
            signs.update(w.lower().removesuffix("s") for w in _NAME.findall(value))
        elif name.lower() == "style" and _HIDDEN.search(value):
            signs.add("hidden")
    return signs


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, without those that hold no text.

    Character references are decoded and white space becomes single spaces. Scripts,
    styles, comments and the page's head are left out. A tag or comment that never ends
    takes the rest of the page with it, as in a browser.
    """
    found, pieces, link_chars, in_link = [], [], 0, False
    stack, opened, at = [("", frozenset())], Counter(), 0

    def flush():
        nonlocal pieces, link_chars
        text = " ".join("".join(pieces).split())
        if text and not opened["head"]:
            found.append(Block(text, link_chars, stack[-1][1], stack[-1][0]))
        pieces, link_chars = [], 0

    def close(tags: tuple[str, ...], within: frozenset = frozenset()):
        """End the innermost open element of ``tags`` and all inside it."""
        for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in tags) else ():
            if stack[depth][0] in tags:
                opened.subtract(t for t, _ in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    while at < len(page):
        start = page.find("<", at)
        text = html.unescape(page[at:start if start >= 0 else len(page)])
        pieces.append(text)
        link_chars += len(text) * in_link
        if start < 0:
            break
        after = page[start + 1:start + 3]
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
        elif after[:1] in ("!", "?") or after[:1] == "/" and not after[1:].isalpha():
            end = page.find(">", start)
            at = end + 1 if end >= 0 else len(page)
        elif not (after[:1].isascii() and after[:1].isalpha() or after[:1] == "/"):
            pieces.append("<")
            at = start + 1
        elif tag := _TAG.match(page, start):
            at = tag.end()
            ends, name = tag[1], tag[2].lower()
            if name in RAW and not ends:
                end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
            elif name == "a":
                in_link = not ends
            elif name == "br":
                pieces.append(" ")
            elif name in BLOCKS:
                flush()
                in_link = in_link and not ends
                if ends:
                    close((name,))
                else:
                    close(("head",) if name == "body" else ("p",))
                    if name in SIBLINGS:
                        close(SIBLINGS[name], OWNERS)
                    if name != "hr" and len(stack) < MAX_DEPTH:
                        stack.append((name, stack[-1][1] | element_signs(name, tag[3])))
                        opened[name] += 1
        else:
            at = len(page)
    flush()
    return found
