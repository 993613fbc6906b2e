"""Required literals of rule patterns, and the literal test in front of each pattern."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from spillway.functions.literals import required_literals
from spillway.operators import code_scan as C
from spillway.operators import rules as R
from spillway.sources.tables import read_table


@pytest.mark.parametrize(
    "pattern, want",
    [
        (r"\bimport\s+requests\b", ("requests",)),
        (r"\brequests\.(?:get|post)\s*\(", ("requests.",)),
        (r"\.(?:upload_file|put_object)\s*\(", ("put_object", "upload_file")),
        (r"ab?c", ("a",)),
        (r"(ab)*cd", ("cd",)),
        (r"[\"']jdbc", ("jdbc",)),
        (r"x[ab]", ("x",)),
        (r"[ab]", ("a", "b")),
    ],
)
def test_literals_of_plain_patterns(pattern, want):
    assert required_literals(pattern) == want


@pytest.mark.parametrize(
    "pattern",
    [
        r"(?i)abc",  # case-insensitive: a literal test would miss upper case
        r"a(?i:bc)d",
        r"(?x)a b",  # free spacing
        r"[a[b]]x",  # Java nests classes; Python reads ']x' as a literal
        r"[a&&b]x",  # Java intersects classes
        r"[]a]bc",  # Python reads the first ']' as a member, Java does not
        r"\Qa.b\E",  # Java quoting
        r"a\vb",  # \v is a class in Java, a character in Python
        r"x\0101y",  # Java reads octal 101 ('A'), Python octal 10 and a '1'
        r"\b{g}abc",  # a grapheme boundary in Java, literal text in Python
        r"a|b*",  # one alternative needs nothing
        r"(unclosed",
        r"\w+",
    ],
)
def test_no_literals_when_unsure(pattern):
    assert required_literals(pattern) == ()


def test_every_python_match_contains_a_literal(spark, oracle_dir):
    """On all lines of the sources and all page addresses, for every rule."""
    rules = R.collect_rules(read_table(spark, oracle_dir, "egress_rules"))
    lines = C.explode_lines(C.load_sources(read_table(spark, oracle_dir, "notebook_sources")))
    texts = [r.line for r in lines.select("line").collect() if r.line is not None]
    texts += [r.url for r in read_table(spark, oracle_dir, "pages").select("url").collect() if r.url]
    checked = 0
    for rule in rules:
        literals = required_literals(rule.pattern)
        if not literals:
            continue
        rx = re.compile(rule.pattern)
        for t in texts:
            if rx.search(t):
                checked += 1
                assert any(s in t for s in literals), (rule.rule_name, t)
    assert checked > 0


def test_literal_test_keeps_the_same_lines(spark, oracle_dir):
    """Per rule, the lines passing the literal-and-pattern test are exactly the pattern's."""
    rules = R.collect_rules(read_table(spark, oracle_dir, "egress_rules"))
    lines = C.explode_lines(C.load_sources(read_table(spark, oracle_dir, "notebook_sources")))
    line = F.col("line")
    aggs = []
    for r in rules:
        plain = line.rlike(r.java_pattern)
        aggs.append(F.count_if(plain).alias(f"p{r.rule_id}"))
        aggs.append(F.count_if(r.matches(line) != plain).alias(f"d{r.rule_id}"))
    row = lines.agg(*aggs).first()
    assert all(row[f"d{r.rule_id}"] == 0 for r in rules)
    assert sum(row[f"p{r.rule_id}"] for r in rules) > 0


def _patterns():
    from hypothesis import strategies as st

    literal = st.sampled_from(["a", "b", "c", "ab", "ba", "abc", "a.", r"\."])
    other = st.sampled_from([".", "[ab]", "[^a]", r"\s", r"\w", r"\b", "^", "$"])
    atom = st.one_of(literal, literal, literal, other)

    def grow(inner):
        return st.one_of(
            st.tuples(inner, inner).map("".join),
            st.tuples(inner, inner, inner).map("".join),
            st.tuples(inner, inner).map(lambda p: f"(?:{p[0]}|{p[1]})"),
            inner.map(lambda p: f"(?:{p})?"),
            inner.map(lambda p: f"(?:{p})*"),
            inner.map(lambda p: f"(?:{p})+"),
            inner.map(lambda p: f"(?:{p}){{1,3}}"),
            inner.map(lambda p: f"(?:{p})+?"),
            inner.map(lambda p: f"(?!{p})"),
            inner.map(lambda p: f"({p})"),
        )

    return st.recursive(atom, grow, max_leaves=8)


def test_literals_hold_on_generated_patterns():
    """Every string a generated pattern matches contains one of its literals."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=1500, deadline=None, derandomize=True)
    @given(_patterns(), st.lists(st.text(alphabet="abc.  ", max_size=10), min_size=1, max_size=20))
    def check(pattern, texts):
        literals = required_literals(pattern)
        if not literals:
            return
        rx = re.compile(pattern)
        for t in texts:
            if rx.search(t):
                assert any(s in t for s in literals), (pattern, t, literals)

    check()
