"""The line-level detection rule catalogue.

Rules are data: a table of (rule_id, rule_name, pattern, category, severity,
enabled).  Patterns are case-sensitive Java regular expressions meant with
Unicode character classes, so a non-breaking space separates words and an
accented host name is made of word characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.literals import required_literals

# Lines are searched for the first characters of the rules' literals.
KEY_CHARS = 8

UNICODE_CLASSES = "(?U)"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_name: str
    pattern: str
    category: str
    severity: str

    @property
    def java_pattern(self) -> str:
        """The pattern with Unicode word, space and boundary classes switched on."""
        return UNICODE_CLASSES + self.pattern

    @property
    def version(self) -> str:
        """The rule's name with a digest of everything that its findings depend on."""
        content = "\x00".join((self.pattern, self.category, self.severity))
        return f"{self.rule_name}:{hashlib.sha256(content.encode()).hexdigest()[:16]}"

    def matches(self, text: Column) -> Column:
        """True where the pattern occurs in ``text``.

        When every match must contain one of a few literal substrings, those
        are tested first; the regular expression then runs only on text that
        could match, and the result is the same.
        """
        found = text.rlike(self.java_pattern)
        literals = required_literals(self.pattern)
        if not literals:
            return found
        present = reduce(lambda a, b: a | b, [text.contains(s) for s in literals])
        return present & found


def enabled(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("enabled"))


def chosen(rules: DataFrame, rule_ids: list[int]) -> DataFrame:
    """Rules picked by id, whatever their enabled flag; unknown ids are ignored."""
    if not rule_ids:
        return rules.where(F.lit(False))
    return rules.where(F.col("rule_id").isin(*[int(i) for i in rule_ids]))


def collect_rules(rules: DataFrame) -> list[Rule]:
    """The catalogue ordered by rule id; people write it, so it does not grow with the data."""
    rows = rules.select("rule_id", "rule_name", "pattern", "category", "severity").collect()
    return sorted(
        (Rule(int(r[0]), r[1], r[2], r[3], r[4]) for r in rows), key=lambda r: r.rule_id
    )


def rules_by_category(rules: DataFrame) -> DataFrame:
    """Enabled rules per (category, severity) with their names in id order."""
    grouped = enabled(rules).groupBy("category", "severity").agg(
        F.count(F.lit(1)).alias("rules"),
        F.array_sort(F.collect_list(F.struct("rule_id", "rule_name"))).alias("_r"),
    )
    return grouped.select(
        "category", "severity", "rules", F.transform("_r", lambda r: r["rule_name"]).alias("rule_names")
    )


def rule_pattern(rules: DataFrame, name: str) -> Rule:
    """One rule of the catalogue by name."""
    found = [r for r in collect_rules(rules.where(F.col("rule_name") == name))]
    if not found:
        raise KeyError(f"no rule named {name!r}")
    return found[0]


def _any_of(words: Iterable[str]) -> str:
    """A pattern for any of some words, none a prefix of another, branching character by character."""
    branches = []
    for head, group in groupby(sorted(words), key=lambda w: w[:1]):
        if head:
            branches.append(f"\\x{{{ord(head):x}}}" + _any_of(w[1:] for w in group))
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})" if branches else ""


@dataclass(frozen=True)
class RuleIndex:
    """Rules by the text that a line must contain for them to match.

    ``table`` has one row per rule and required literal under the literal's
    key; ``keys_of`` finds the keys in a line with one pattern.  The key of
    rules without a literal is '', which every line has.
    """

    table: DataFrame
    pattern: str
    has_unkeyed: bool

    def keys_of(self, line: Column) -> Column:
        always = [F.lit("")] if self.has_unkeyed else []
        if not self.pattern:
            return F.array(*always).cast("array<string>")
        found = F.array_distinct(F.regexp_extract_all(line, F.lit(self.pattern), F.lit(1)))
        return F.concat(found, F.array(*always)) if always else found


def rule_index(spark: SparkSession, rules: list[Rule]) -> RuleIndex:
    """Index a catalogue of any size for ``match_rules``."""
    literals = {r: required_literals(r.pattern) or ("",) for r in rules}
    heads = {s[:KEY_CHARS] for found in literals.values() for s in found} - {""}
    # A key that starts with another gives way to it, so one place in a line has one key.
    key = {h: next(h[:n] for n in range(1, len(h) + 1) if h[:n] in heads) for h in heads} | {"": ""}
    rows = [
        {"key": key[s[:KEY_CHARS]], "literal": s, "earlier": list(found[:i]), "rule_id": r.rule_id, "rule_name": r.rule_name,
         "category": r.category, "severity": r.severity, "java_pattern": r.java_pattern, "version": r.version}
        for r, found in literals.items()
        for i, s in enumerate(found)
    ]
    text = ("key", "literal", "rule_name", "category", "severity", "java_pattern", "version")
    schema = pa.schema([("rule_id", pa.int32()), ("earlier", pa.list_(pa.string())), *((c, pa.string()) for c in text)])
    keys = set(key.values()) - {""}
    return RuleIndex(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema)),
        f"(?=({_any_of(keys)}))" if keys else "",
        any(row["key"] == "" for row in rows),
    )
