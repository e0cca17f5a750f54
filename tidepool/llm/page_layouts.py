"""Labelled web pages to learn from: common layouts filled with made-up words.

Pages in the wild carry no marks of what their main text is. These pages are composed,
so it is known for each block. Layouts vary in tags, in names of classes and in what
surrounds or interrupts the text; some pages name nothing and leave only the text to tell.
"""

from __future__ import annotations

import random

# Stands at the start of every block of main text.
MARK = "\ue000"

# Elements that say what they hold without a name.
TELLING = ("article", "aside", "dialog", "footer", "form", "header", "main", "menu", "nav")

# Elements around the main text: tag and possible names.
MAIN = [("article", "post entry story"), ("main", "main content"), ("div", "content article post entry body text story"),
        ("section", "article content post"), ("td", "content text main"), ("div", "")]
# Elements around everything else. Names are those that sites commonly give to such parts.
MENUS = [("nav", "nav navbar menu"), ("div", "menu nav navigation breadcrumb topbar tab toolbar"), ("ul", "menu nav pagination pager breadcrumb"),
         ("menu", "menu")]
HEADERS = [("header", "header masthead top site"), ("div", "header masthead branding logo banner top")]
FOOTERS = [("footer", "footer site bottom"), ("div", "footer bottom copyright legal colophon")]
ASIDES = [("aside", "sidebar widget related"), ("div", "sidebar widget related recommended aside popular trending rail"),
          ("section", "related more recommended")]
NOTICES = [("div", "cookie notice consent gdpr privacy alert banner popup modal overlay hidden"), ("dialog", "cookie consent modal"),
           ("section", "notice cookie alert")]
ADVERTS = [("div", "ad ads advert advertisement sponsor sponsored promo promotion adsense banner"), ("aside", "ad advert sponsored promo"),
           ("section", "ad promo sponsored")]
FORMS = [("form", "search login subscribe newsletter signup contact"), ("div", "newsletter subscribe signup search login")]
COMMENTS = [("section", "comment comments discussion reply"), ("div", "comment comments disqus reply respond thread discussion feedback"),
            ("ol", "commentlist comments"), ("article", "comment reply")]
SHARES = [("div", "share social sharing follow tag meta"), ("ul", "social share tag")]


class Composer:
    """Random pages; the same ones for the same seed."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def word(self) -> str:
        return "".join(self.rng.choice("bcdfglmnprst") + self.rng.choice("aeiouäéñü") for _ in range(self.rng.randint(1, 4)))

    def sentences(self, most: int) -> str:
        return " ".join(" ".join(self.word() for _ in range(self.rng.randint(1, 14))).capitalize() + self.rng.choice("...?!")
                        for _ in range(self.rng.randint(1, most)))

    def label(self) -> str:
        return " ".join(self.word() for _ in range(self.rng.randint(1, 4))).capitalize()

    def wrap(self, kinds: list[tuple[str, str]], inner: str) -> str:
        tag, names = self.rng.choice(kinds)
        names = names.split()
        attribute = self.rng.choice(["class", "class", "id"])
        named = f' {attribute}="{self.rng.choice(names)}"' if names and (tag not in TELLING or kinds is COMMENTS or self.rng.random() < 0.5) else ""
        return f"<{tag}{named}>{inner}</{tag}>"

    def links(self) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{self.label()}</a></li>' for _ in range(self.rng.randint(1, 9))) + "</ul>"

    def prose(self, mark: str = "") -> str:
        """Paragraphs, headings, lists and quotations; ``mark`` starts each block."""
        def text(short: float) -> str:
            words = self.label() if self.rng.random() < short else self.sentences(6)
            return mark + words + (f' <a href="/">{self.label()}</a> {self.word()}.' if self.rng.random() < 0.2 else "")

        def block() -> str:
            kind = self.rng.choices(["p", "h2", "li", "blockquote", "pre", "div", "td"], [12, 2, 3, 1, 1, 1, 1])[0]
            if kind in ("li", "td"):
                items = "".join(f"<{kind}>{text(0.4)}</{kind}>" for _ in range(self.rng.randint(1, 6)))
                return f"<ul>{items}</ul>" if kind == "li" else f"<table><tr>{items}</tr></table>"
            return f"<{kind}>{text(1 if kind == 'h2' else 0.15)}</{kind}>"

        return "".join(block() for _ in range(self.rng.randint(1, 8)))

    def aside(self, kinds: list[tuple[str, str]]) -> str:
        """A part that is no main text: short words, links or whole sentences."""
        inner = {id(MENUS): self.links, id(SHARES): self.links, id(COMMENTS): self.prose, id(ASIDES): lambda: self.rng.choice([self.links, self.prose])()}
        plain = lambda: self.rng.choice([f"{self.sentences(3)}", f"<p>{self.sentences(2)}</p>", f"<p>{self.label()}</p>"])
        text = inner.get(id(kinds), plain)()
        if kinds is FORMS:
            text = f"<label>{self.label()}</label><select><option>{self.word()}</option></select>{text}<button>{self.word()}</button>"
        if kinds is FOOTERS:
            text = f"&copy; {self.word()} &middot; {text}"
        return self.wrap(kinds, text)

    def page(self) -> str:
        some = lambda parts, share: "".join(self.aside(p) for p in parts if self.rng.random() < share)
        parts = [f"<h1>{MARK}{self.label()}</h1>" if self.rng.random() < 0.8 else "", self.prose(MARK)]
        parts += [some([ADVERTS, ASIDES, NOTICES, FORMS, SHARES, MENUS], 0.12), self.prose(MARK), some([SHARES, COMMENTS, FORMS, FOOTERS], 0.15)]
        main = self.wrap(MAIN, "".join(parts))
        return (f"<html><head><title>{self.label()}</title></head><body>" + some([NOTICES, HEADERS, MENUS, ADVERTS, FORMS], 0.5) + main
                + some([ASIDES, COMMENTS, ADVERTS, SHARES, FORMS, NOTICES, FOOTERS], 0.5) + "</body></html>")
