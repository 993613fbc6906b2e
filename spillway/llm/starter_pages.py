"""Labelled web pages that the main-text model learns from when no others are given.

Each page is put together from common ways to mark up the parts of a site, filled with
made-up words, and comes with the text of its article.
"""

from __future__ import annotations

import random

#: Class, id or role names by which sites mark a part, and elements made for it.
PARTS = {
    "header": ("header", "header masthead topbar banner site-header page-header branding logo"),
    "menu": ("nav", "nav menu navbar navigation breadcrumb breadcrumbs links tabs toc main-menu pagination"),
    "sidebar": ("aside", "sidebar side widget related trending popular recommended more-stories tags categories complementary"),
    "advert": ("div", "ad ads advert advertisement sponsored sponsor promo promotion banner-ad adslot"),
    "notice": ("div", "notice cookie cookies consent gdpr alert popup modal newsletter subscribe paywall message warning disclaimer"),
    "comments": ("section", "comments comment replies discussion respond reader-comments disqus feedback reviews"),
    "form": ("form", "search login signup contact form search-form"),
    "share": ("div", "share social sharing follow toolbar buttons meta byline"),
    "footer": ("footer", "footer copyright legal colophon site-footer bottom contentinfo"),
}
MAIN = "content article post entry story main text body article-body post-content entry-content main-content prose page-content"
WRAPPERS = "wrapper container page site layout row column inner grid wrap outer"


class _Page:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.lines: list[str] = []

    def words(self, least: int, most: int, mark: str = "") -> str:
        pick = self.random.choice
        return " ".join("".join(pick("bdfgklmnprstv") + pick("aeiou") for _ in range(self.random.randint(1, 4))) for _ in range(self.random.randint(least, most))) + mark

    def named(self, names: str, tag: str = "div") -> str:
        name = self.random.choice(names.split())
        return f'<{tag} {self.random.choice(["class", "class", "id", "role"])}="{name}">'

    def part(self, kind: str) -> str:
        """Something around the article, marked by its element, by a name, or by both."""
        tag, names = PARTS[kind]
        style = self.random.random()
        start = f"<{tag}>" if style < 0.35 and tag != "div" else self.named(names, tag if style < 0.6 else "div")
        tag = start[1:].split(">")[0].split()[0]
        if kind in ("comments", "notice", "advert") or self.random.random() < 0.3:
            inner = "".join(self.random.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(self.words(3, 60, ".")) for _ in range(self.random.randint(1, 4)))
        else:
            inner = "<ul>" + "".join(f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(self.random.randint(2, 8))) + "</ul>"
        return f"{start}{inner}</{tag}>"

    def block(self) -> str:
        """A block of the article; its text goes to the label."""
        tag = self.random.choices(["p", "h2", "li", "blockquote", "td", "pre", "div", "figcaption"], [14, 2, 2, 1, 1, 1, 2, 1])[0]
        text = self.words(1, 8) if tag == "h2" else self.words(1, 90, self.random.choice([".", ".", ""]))
        self.lines.append(text)
        around = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>", "figcaption": "<figure>{}</figure>"}.get(tag, "{}")
        return around.format(f"<{tag}>{text}</{tag}>")

    def article(self) -> str:
        pick = self.random.random
        start = self.random.choice(["<article>", "<article>", "<main>", self.named(MAIN), self.named(MAIN), self.named(MAIN, "section")])
        self.lines.append(self.words(2, 10))
        title = f"<h1>{self.lines[-1]}</h1>"
        parts = [f"<header>{title}</header>" if pick() < 0.25 else title]
        for _ in range(self.random.randint(1, 12)):
            parts.append(self.block())
            if pick() < 0.08:
                parts.append(self.part(self.random.choice(["advert", "share", "sidebar", "notice", "form"])))
        if pick() < 0.2:
            parts.append(self.part("comments"))
        return f"{start}{''.join(parts)}</{start[1:].split('>')[0].split()[0]}>"

    def html(self) -> str:
        around = lambda kinds, share: [self.part(k) for k in kinds if self.random.random() < share]
        before = around(["notice", "header", "menu", "form", "advert", "sidebar"], 0.6)
        article = self.article()
        for _ in range(self.random.randint(0, 2)):
            article = f"{self.named(WRAPPERS)}{article}</div>"
        return "<html><body>" + "".join([*before, article, *around(["share", "comments", "sidebar", "advert", "form", "footer"], 0.6)]) + "</body></html>"


def starter_pages(n: int = 400) -> list[tuple[str, str]]:
    """``n`` pairs of a page and its main text."""
    pages = []
    for seed in range(n):
        page = _Page(seed)
        html = page.html()
        pages.append((html, "\n".join(page.lines)))
    return pages
