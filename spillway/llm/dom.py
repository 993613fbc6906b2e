"""Web pages as trees of blocks with the text runs they hold."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

#: Elements that flow inside a line of text and so do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rp rt s samp small span strike strong sub sup time tt u var wbr "
    "math semantics annotation annotation-xml mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover "
    "mmultiscripts mprescripts mtable mtr mtd mstyle mpadded mphantom menclose merror".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a page never shows as prose.
HIDDEN = frozenset("script style noscript template head title svg iframe object select option textarea button canvas audio video annotation annotation-xml".split())
#: A start tag on the left ends an open element on the right, up to the container after it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_ENDS_HIDDEN_HEAD = "body"


class BlockTree(HTMLParser):
    """Parses a page, however broken, into nodes in page order; parents come before children.

    ``parents`` and ``names`` describe each node; text runs are the nodes named ``#text``, and
    ``texts`` has their text, white space as single spaces, with the share of it in links.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.attributes = [-1], ["#page"], [""]
        self.texts: dict[int, tuple[str, float]] = {}
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.count: Counter[str] = Counter()
        self.run: list[str] = []
        self.linked = self.hidden = 0
        self.feed(html)
        self.close()
        self._end_run()

    def _node(self, name: str, attributes: str = "") -> int:
        self.parents.append(self.open[-1][1])
        self.names.append(name)
        self.attributes.append(attributes)
        return len(self.names) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.texts[self._node("#text")] = (text, min(1.0, self.linked / len(text)))
        self.run, self.linked = [], 0

    def _pop(self, depth: int) -> None:
        """Close every element from ``depth`` on."""
        if any(name not in INLINE for name, _ in self.open[depth:]):
            self._end_run()
        for name, _ in self.open[depth:]:
            self.count[name] -= 1
            self.hidden -= name in HIDDEN
        del self.open[depth:]

    def _close_open(self, names: set[str], until: set[str]) -> None:
        if not any(self.count[n] > 0 for n in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in until:
                return
            if self.open[depth][0] in names:
                self._pop(depth)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.run.append(" ")
            return
        if tag == _ENDS_HIDDEN_HEAD:
            self._close_open({"head"}, set())
        if tag not in INLINE:
            self._close_open({"p"}, {"td", "th", "li", "div", "section", "article", "blockquote"})
            if tag in CLOSES:
                self._close_open(*CLOSES[tag])
            self._end_run()
            node = self._node(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        else:
            node = self.open[-1][1]
        self.open.append((tag, node))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and (self.count["svg"] > 0 or self.count["math"] > 0):  # only there does the slash close an element
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] > 0:
            self._pop(max(k for k, (name, _) in enumerate(self.open) if name == tag) if self.open[-1][0] != tag else len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.count["a"] > 0:
                self.linked += len(data)


_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def attribute_words(value: str) -> list[str]:
    """Lower-cased words of class, id and role values, split at case changes too."""
    return [w.lower() for w in _WORDS.findall(value)]
