"""Substrings that every match of a regular expression must contain.

A scan looks for many rules in many lines, and almost no line matches.  Finding
substrings is far cheaper than running regular expressions, so a rule's pattern
runs only on lines that contain one of its required literals.

The required literals are read from Python's own parse of the pattern.  Rule
patterns are written in the syntax common to Java and Python; anything this
module cannot be sure of (case-insensitive flags, syntax the two read
differently, a parse error) yields no literals, and the rule is then tested
by its pattern alone.  The result never changes which lines match.
"""

from __future__ import annotations

import re
import warnings

try:
    from re import _constants as C
    from re import _parser as P
except ImportError:
    P = None
    C = None

# Escapes whose meaning differs between Java and Python patterns: \v is a
# class in Java, \Q...\E quotes in Java, octal \0 takes up to three more
# digits in Java but two in Python, and \b{g} is a grapheme boundary in Java
# but a boundary and the literal text {g} in Python.
_UNSURE = ("\\v", "\\Q", "\\E", "\\0", "\\b{")

# Inline flags for case-insensitive or free-spacing patterns.
_FLAGS = re.compile(r"\(\?[a-zA-Z]*[ixX]")


def required_literals(pattern: str) -> tuple[str, ...]:
    """Substrings one of which occurs in every match of ``pattern``, or ()."""
    if P is None or any(u in pattern for u in _UNSURE) or _FLAGS.search(pattern):
        return ()
    if _java_only_sets(pattern):
        return ()
    try:
        with warnings.catch_warnings():
            # Nested or combined character sets parse differently in Java.
            warnings.simplefilter("error")
            tree = P.parse(pattern)
    except (re.error, Warning, RecursionError, ValueError):
        return ()
    if tree.state.flags & re.IGNORECASE:
        return ()
    found = _sequence(list(tree))
    if not found or any(not s for s in found):
        return ()
    return tuple(sorted(found))


def _java_only_sets(pattern: str) -> bool:
    """True when a character class is read differently by Java and Python.

    Java nests classes and intersects them with ``&&``; Python reads a ']'
    right after the opening bracket as a member.
    """
    in_class = False
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        if not in_class:
            if ch == "[":
                in_class = True
                i += 1
                if i < n and pattern[i] == "^":
                    i += 1
                if i < n and pattern[i] == "]":
                    # Python reads a leading ']' as a member; Java does not.
                    return True
                continue
        elif ch == "[" or pattern.startswith("&&", i):
            return True
        elif ch == "]":
            in_class = False
        i += 1
    return False


def _better(a: frozenset[str] | None, b: frozenset[str] | None) -> frozenset[str] | None:
    """The more selective of two requirement sets (longest shortest literal)."""
    if a is None:
        return b
    if b is None:
        return a
    ka = (min(map(len, a)), -len(a))
    kb = (min(map(len, b)), -len(b))
    return a if ka >= kb else b


def _sequence(items: list) -> frozenset[str] | None:
    """Requirement of a concatenation: the best of its mandatory parts."""
    best = None
    run: list[str] = []
    for op, arg in items:
        if op is C.LITERAL:
            run.append(chr(arg))
            continue
        if run:
            best = _better(best, frozenset(["".join(run)]))
            run = []
        if op in (C.AT, C.ASSERT, C.ASSERT_NOT):
            # Zero-width: consumes nothing; the parts around it are still
            # mandatory but no longer adjacent.
            continue
        best = _better(best, _node(op, arg))
    if run:
        best = _better(best, frozenset(["".join(run)]))
    return best


def _node(op, arg) -> frozenset[str] | None:
    if op is C.SUBPATTERN:
        _group, add_flags, _del_flags, sub = arg
        if add_flags & re.IGNORECASE:
            return None
        return _sequence(list(sub))
    if op is C.ATOMIC_GROUP:
        return _sequence(list(arg))
    if op in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT):
        low, _high, sub = arg
        return _sequence(list(sub)) if low >= 1 else None
    if op is C.BRANCH:
        _, branches = arg
        out: set[str] = set()
        for b in branches:
            req = _sequence(list(b))
            if req is None:
                return None
            out |= req
        return frozenset(out)
    if op is C.IN:
        # A set of single literal characters, such as [ab], is a choice of
        # one-character literals; anything wider gives no requirement.
        chars = [chr(a) for o, a in arg if o is C.LITERAL]
        if chars and len(chars) == len(arg):
            return frozenset(chars)
        return None
    return None
