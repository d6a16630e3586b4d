"""Labelled example pages for the main-text model.

Pages are composed from the parts that web pages have in common, in varied order,
nesting and markup, so the truth about every element is known. Main text carries the
attribute `data-main`, which the model never sees.
"""

from __future__ import annotations

import random

#: Parts around the main text: tags that may hold them, and class or id tokens.
BOILERPLATE = {
    "menu": (["nav", "ul", "div"], "nav menu navbar navigation breadcrumb topbar links"),
    "header": (["header", "div"], "header masthead banner branding site-header top"),
    "footer": (["footer", "div"], "footer copyright legal site-footer bottom colophon"),
    "sidebar": (["aside", "div", "section"], "sidebar widget related recommended popular more rail"),
    "notice": (["div", "aside", "section"], "notice cookie consent alert privacy gdpr popup modal"),
    "advert": (["div", "aside", "section"], "ad ads advert advertisement sponsor sponsored promo banner-ad"),
    "form": (["form", "div"], "form search login subscribe newsletter signup contact"),
    "comments": (["section", "div", "ul", "ol"], "comments comment reply replies discussion responses thread"),
    "share": (["div", "ul"], "share social follow tags author-box"),
}
MAIN = (["article", "main", "div", "section"], "article content post entry story main body text page")


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        text = [("".join(r.choices("abcdefghilmnoprstuvé", k=r.randint(2, 9)))) for _ in range(r.randint(low, high))]
        return ", ".join(" ".join(text[i : i + 9]) for i in range(0, len(text), 9)).capitalize() + "."

    def element(self, tags: list[str], tokens: str, inner: str, main: bool = False) -> str:
        r = self.random
        tag = r.choice(tags)
        named = r.random() < (0.5 if tag in ("article", "main", "nav", "footer", "header", "aside", "form") else 0.9)
        label = f' {r.choice(["class", "id"])}="{r.choice(tokens.split())}"' if named else ""
        return f"<{tag}{label}{' data-main' if main else ''}>{inner}</{tag}>"

    def part(self, kind: str) -> str:
        r = self.random
        tags, tokens = BOILERPLATE[kind]
        if kind in ("menu", "share"):
            inner = "".join(f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(r.randint(2, 12)))
            inner = inner if "ul" in tags and r.random() < 0.2 else f"<ul>{inner}</ul>"
        elif kind == "comments":
            inner = "<h3>" + self.words(1, 2) + "</h3>" + "".join(
                self.element(["div", "li"], "comment reply", f"<p>{self.words(3, 60)}</p>") for _ in range(r.randint(1, 8)))
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        elif kind == "sidebar":
            inner = f"<h3>{self.words(1, 4)}</h3>" + "".join(f'<p><a href="/x">{self.words(2, 9)}</a></p>' for _ in range(r.randint(1, 8)))
        else:
            inner = r.choice(["{}", "<p>{}</p>", '{} <a href="/x">more</a>']).format(self.words(2, 40))
        return self.element(tags, tokens, inner)

    def main(self) -> str:
        r, parts = self.random, []
        if r.random() < 0.8:
            parts.append(f"<h1 data-main>{self.words(1, 12)}</h1>")
        for _ in range(r.choice([1, 2, 4, 8, 16])):
            kind = r.random()
            if kind < 0.8:
                parts.append(f"<p data-main>{self.words(1, r.choice([3, 30, 200]))}</p>")
            elif kind < 0.87:
                parts.append(f"<h2 data-main>{self.words(1, 8)}</h2>")
            elif kind < 0.94:
                items = "".join(f"<li data-main>{self.words(2, 25)}</li>" for _ in range(r.randint(2, 6)))
                parts.append(f"<ul data-main>{items}</ul>")
            else:
                parts.append(f"<blockquote data-main><p data-main>{self.words(4, 50)}</p></blockquote>")
            if r.random() < 0.06:
                parts.append(self.part(r.choice(["advert", "share", "form", "sidebar"])))
        if r.random() < 0.15:
            parts.append(self.part("comments"))
        return self.element(*MAIN, "".join(parts), main=True)

    def html(self) -> str:
        r = self.random
        before = [self.part(k) for k in ("header", "menu", "notice", "advert", "form") if r.random() < 0.5]
        after = [self.part(k) for k in ("sidebar", "comments", "share", "advert", "notice", "footer") if r.random() < 0.5]
        r.shuffle(before)
        body, page = "".join(before), self.main()
        if r.random() < 0.3:
            side = self.part("sidebar")
            page = f'<div class="{r.choice(["wrapper", "container", "row", "layout"])}" data-main>{r.choice([side + page, page + side])}</div>'
        return f"<html><body>{body}{page}{''.join(after)}</body></html>"


def example_page(seed: int) -> str:
    """One labelled page; the same seed gives the same page."""
    return _Page(seed).html()
