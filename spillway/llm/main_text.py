"""Main text of web pages by a tree-structured graphical model.

Every block element and text run of a page is a node that is either content or not.
Its tag, names and text give it a potential, and each parent and child share one.  Messages
passed from the leaves to the root and back (sum-product) give each node's exact
probability, and the text runs more likely content than not are the main text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.dom import BlockTree, attribute_words
from spillway.llm.starter_pages import starter_pages
from spillway.llm.utf8 import use_text_batches


def _signs(tree: BlockTree, node: int) -> list[str]:
    """What a node shows of itself."""
    name = tree.names[node]
    if name != "#text":
        return ["tag " + name, *{"name " + w for w in attribute_words(tree.attributes[node])}]
    text, linked = tree.texts[node]
    return [f"letters {min(len(text), 4000).bit_length()}", f"linked {round(3 * linked)}", "in " + tree.names[tree.parents[node]]]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@dataclass
class TreeModel:
    """Log-potentials of signs, for content, and of (kind of child, parent's state, child's state)."""

    signs: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    edges: dict[tuple[bool, int, int], float] = field(default_factory=lambda: defaultdict(float))

    def beliefs(self, tree: BlockTree) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of content of each node: from all the page, from below it, and of its parent without it."""
        n, parents, get = len(tree.names), tree.parents, self.signs.get
        below = [sum(get(s, 0.0) for s in _signs(tree, k)) for k in range(n)]
        up, table = [0.0] * n, {t: [self.edges.get((t, p, c), 0.0) for p in (0, 1) for c in (0, 1)] for t in (False, True)}
        for k in range(n - 1, 0, -1):
            e00, e01, e10, e11 = table[k in tree.texts]
            up[k] = _log_sum(e10, e11 + below[k]) - _log_sum(e00, e01 + below[k])
            below[parents[k]] += up[k]
        belief, beside = below[:], [0.0] * n
        for k in range(1, n):
            e00, e01, e10, e11 = table[k in tree.texts]
            beside[k] = belief[parents[k]] - up[k]
            belief[k] += _log_sum(e01, e11 + beside[k]) - _log_sum(e00, e10 + beside[k])
        return belief, below, beside

    def main_text(self, html: str | None) -> str:
        """Text runs that are content, one a line."""
        if not html:
            return ""
        tree = BlockTree(html)
        belief = self.beliefs(tree)[0]
        return "\n".join(text for k, (text, _) in tree.texts.items() if belief[k] > 0)


def _states(tree: BlockTree, text: str) -> list[int]:
    """Labels of a page's nodes: text runs that are lines of the main text, and what mostly holds such."""
    lines, good, total = set(text.split("\n")), [0] * len(tree.names), [0] * len(tree.names)
    for k in range(len(tree.names) - 1, -1, -1):
        if k in tree.texts:
            total[k] = len(tree.texts[k][0])
            good[k] = total[k] * (tree.texts[k][0] in lines)
        if k:
            good[tree.parents[k]] += good[k]
            total[tree.parents[k]] += total[k]
    return [int(2 * g > t) for g, t in zip(good, total, strict=True)]


def train(pages: Iterable[tuple[str, str]], *, rounds: int = 12, rate: float = 0.3) -> TreeModel:
    """Fit on pairs of a page and its main text (blocks on lines) by gradient ascent on the likelihood.

    The slope of each potential is how often the labels show it less how often the model
    expects it, and the expectations come from the same messages as predictions.
    """
    model, seen = TreeModel(), defaultdict(lambda: 1e-6)
    trees = [(tree := BlockTree(html), _states(tree, text), [_signs(tree, k) for k in range(len(tree.names))]) for html, text in pages]

    def step(weights: dict, key: object, slope: float) -> None:
        seen[key] += slope * slope
        weights[key] += rate * slope / math.sqrt(seen[key]) - 1e-4 * weights[key]

    for _ in range(rounds):
        for tree, states, signs in trees:
            belief, below, beside = model.beliefs(tree)
            slopes: dict = defaultdict(float)
            for k, state in enumerate(states):
                miss = state - 1 / (1 + math.exp(-max(-50.0, min(50.0, belief[k]))))
                for sign in signs[k]:
                    slopes[sign] += miss
                if k:
                    kind = k in tree.texts
                    joint = {(p, c): model.edges[kind, p, c] + p * beside[k] + c * below[k] for p in (0, 1) for c in (0, 1)}
                    top = max(joint.values())
                    joint = {x: math.exp(v - top) for x, v in joint.items()}
                    whole = sum(joint.values())
                    for (p, c), v in joint.items():
                        slopes[kind, p, c] += ((p, c) == (states[tree.parents[k]], state)) - v / whole
            for key, slope in slopes.items():
                step(model.signs if isinstance(key, str) else model.edges, key, slope)
    return TreeModel(dict(model.signs), dict(model.edges))


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, and n_chars, its code points, to every row.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined in page order by a line feed.  A null or empty page has an empty text.  Without a
    ``model``, one is trained on the starter pages.  Existing columns of these names are replaced.
    """
    use_text_batches(pages.sparkSession)
    model = model or train(starter_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html) for html in batch.column("html").to_pylist()]
            kept = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                names=[*kept, "text", "n_chars"],
            )

    kept = [f for f in pages.schema if f.name not in ("text", "n_chars", "html")]
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string, n_chars long"])
    return pages.select(*(F.col(f"`{f.name}`") for f in kept), "html").mapInArrow(extract, fields)


def pages_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    return extract_main_text(pages.select("page_id", "url", "html"))
