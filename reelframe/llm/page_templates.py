"""Training pages for the block labeller: made-up pages whose main text is known.

Layouts, names and boilerplate are drawn from the lists below, the prose from
random syllables, so a labeller learns where main text stands, not what it says.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Put before each block of main text and taken off before the labeller sees it.
MARK = "\ue000"

SYLLABLES = "an be ca de el fi go ha in jo ka le mo na or pe qui ra se th ti un ver wa xo ya zu é ä ñ ß ção sch".split()
ARTICLES = [
    "article", "main", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry-content"', 'section class="story"',
    'div class="article-body"', 'main id="main"', 'div role="main"', "div", "td", 'div class="text"', 'article class="post"',
]
MENUS = ["nav", 'div class="menu"', 'ul id="navigation"', 'div class="nav-bar"', "header", 'div class="breadcrumbs"', 'div class="pagination"']
ASIDES = ["aside", 'div class="sidebar"', 'div id="related"', 'div class="widget"', 'section class="recommended"', 'div class="tags"', 'div class="share"']
HEADERS = ["header", 'div id="header"', 'div class="masthead"', 'div class="site-header"', 'div class="banner"']
FOOTERS = ["footer", 'div id="footer"', 'div class="site-footer"', 'div class="copyright"', 'footer class="legal"']
ADVERTS = ['div class="ad"', 'div class="advert"', 'div class="sponsored"', 'aside class="ads"', 'div id="promo"', 'div class="advertisement"']
NOTICES = ['div class="cookie-notice"', 'div id="consent"', 'div class="alert"', 'div role="alert"', 'div class="notice"', 'div class="popup"', 'div class="modal"']
COMMENTS = ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="replies"', 'div id="disqus-thread"', 'section class="reader-comments"', 'div class="discussion"']
PHRASES = [
    "All rights reserved", "We use cookies to improve your experience", "Subscribe to our newsletter", "Share this page", "Read more",
    "Leave a reply", "Sign in", "Log in", "Home", "About us", "Contact", "Privacy policy", "Terms of use", "Related articles", "Advertisement",
    "Search", "Next", "Previous", "Follow us", "Accept all", "Menu", "Skip to content", "Your email address",
]


class _Page:
    def __init__(self, chance: random.Random):
        self.chance = chance
        self.junk = chance.choice(["", "", "", "", "###", "&amp;&amp;", "%%%"])

    def words(self, least: int, most: int) -> str:
        n = min(most, least + int(self.chance.expovariate(3 / (most - least + 1))))
        found = ["".join(self.chance.choices(SYLLABLES, k=self.chance.randint(1, 4))) + self.junk for _ in range(max(1, n))]
        return " ".join(found).capitalize()

    def sentence(self, least: int = 3, most: int = 30) -> str:
        return self.words(least, most) + self.chance.choice([".", ".", ".", "!", "?", ""])

    def inside(self, opening: str, *parts: str) -> str:
        return f"<{opening}>{''.join(parts)}</{opening.split()[0]}>"

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.chance.choice([self.words(1, 4), self.chance.choice(PHRASES)])}</a>' for i in range(self.chance.randint(2, 8))]
        return self.inside("ul", *(f"<li>{i}</li>" for i in items)) if self.chance.random() < 0.7 else " | ".join(items)

    def main_block(self) -> str:
        kind = self.chance.random()
        text = MARK + " ".join(self.sentence() for _ in range(self.chance.choice([1, 1, 2, 3, 5, 12])))
        if kind < 0.68:
            return "<p>" + self.chance.choice(["", "", "<b>", "<em>"]) + text + self.chance.choice(["</p>", "</p>", "</p>", "<br>", ""])
        if kind < 0.78:
            return self.inside(self.chance.choice(["h2", "h3"]), MARK + self.words(1, 9))
        if kind < 0.86:
            return self.inside(self.chance.choice(["ul", "ol"]), *(f"<li>{MARK}{self.sentence(1, 12)}</li>" for _ in range(self.chance.randint(1, 6))))
        return self.inside(self.chance.choice(["blockquote", "pre", "div", "figcaption", "p"]), text)

    def interruption(self) -> str:
        return self.chance.choice([self.advert, self.form, self.aside])()

    def article(self) -> str:
        parts = [self.inside("h1", MARK + self.words(1, 12))] if self.chance.random() < 0.85 else []
        for _ in range(self.chance.choice([1, 1, 2, 3, 5, 8, 15, 30])):
            parts += [self.main_block()] * self.chance.choice([1] * 30 + [2, 5, 40])  # some lines repeat
            if self.chance.random() < 0.05:
                parts.append(self.interruption())
        if self.chance.random() < 0.15:
            parts.append(self.comments())
        found = self.inside(self.chance.choice(["article", self.chance.choice(ARTICLES)]), *parts)
        return f"<table><tr>{found}</tr></table>" if found.startswith("<td") else found

    def menu(self) -> str:
        return self.inside(self.chance.choice(MENUS), self.links())

    def header(self) -> str:
        return self.inside(self.chance.choice(HEADERS), self.inside(self.chance.choice(["h1", "div", "p"]), self.words(1, 4)), self.sentence(2, 10))

    def advert(self) -> str:
        return self.inside(self.chance.choice(ADVERTS), self.chance.choice(["", "<p>"]), self.sentence(2, 25), self.chance.choice(["", " " + self.sentence(2, 9)]))

    def notice(self) -> str:
        return self.inside(self.chance.choice(NOTICES), self.chance.choice(PHRASES), ". ", self.sentence(2, 20), "<button>OK</button>")

    def form(self) -> str:
        return self.inside("form", f"<label>{self.chance.choice(PHRASES)}</label><input name=q>", f"<p>{self.sentence(2, 12)}</p>", "<button>Send</button>")

    def aside(self) -> str:
        return self.inside(self.chance.choice(ASIDES), f"<h3>{self.words(1, 4)}</h3>", self.chance.choice([self.links(), f"<p>{self.sentence()}</p>"]))

    def comments(self) -> str:
        each = [f"<b>{self.words(1, 2)}</b><p>{' '.join(self.sentence() for _ in range(self.chance.randint(1, 4)))}</p>" for _ in range(self.chance.randint(1, 6))]
        return self.inside(self.chance.choice(COMMENTS), "<h3>Comments</h3>", *(self.inside(self.chance.choice(["div", "li"]), e) for e in each))

    def footer(self) -> str:
        return self.inside(self.chance.choice(FOOTERS), "&copy; ", self.words(1, 3), " &middot; ", self.chance.choice([self.sentence(2, 15), self.links()]))

    def whole(self) -> str:
        def some(share: float, *parts) -> list[str]:
            return [p() for p in parts if self.chance.random() < share]

        before = some(0.6, self.menu, self.header) + some(0.3, self.advert, self.notice, self.aside, self.form)
        self.chance.shuffle(before)
        after = some(0.35, self.advert, self.aside, self.comments, self.form, self.menu, self.notice)
        self.chance.shuffle(after)
        body = "".join([*before, self.article(), *after, *some(0.8, self.footer)])
        wrapped = self.inside(self.chance.choice(['div id="page"', 'div class="wrapper"', "div"]), body) if self.chance.random() < 0.4 else body
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{wrapped}"


def training_pages(n: int, seed: int) -> Iterator[str]:
    """``n`` pages in which each block of main text starts with MARK."""
    chance = random.Random(seed)
    for _ in range(n):
        yield _Page(chance).whole()
