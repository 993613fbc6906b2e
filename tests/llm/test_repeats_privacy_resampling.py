"""Periodic runs, personal data and importance resampling against plain models, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from spillway.llm.crc_table import crc32_spans
from spillway.llm.importance_sample import importance_sample
from spillway.llm.periodic_runs import documents_runs, find_runs, periodic_runs
from spillway.llm.personal_data import documents_personal_data, find_personal_data

DOCS = "doc_id long, text string, row long, score string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use for themselves."""
    return spark.createDataFrame([(*row, 1, "clash") for row in texts], DOCS)


def plain_runs(words, least_words, least_repeats):
    """Start, end and period of each run, by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for k, x in enumerate(same):
            if not x:
                if k + period - start >= max(least_words, least_repeats * period):
                    found.setdefault((start, k + period), period)
                start = k + 1
    return sorted((a, b, p) for (a, b), p in found.items())


@pytest.mark.parametrize(("least_words", "least_repeats"), [(2, 2), (6, 4)])
def test_runs_equal_a_plain_search(least_words, least_repeats):
    pick = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(pick.randint(1, 4)):
            part = pick.choices("abc"[: pick.randint(1, 3)], k=pick.randint(0, 12))
            texts.append((part * pick.randint(1, 5))[: pick.randint(0, 40)] + pick.choices("ab", k=pick.randint(0, 4)))
        words = np.array([ord(w) for t in texts for w in t], np.int64)
        sizes = [len(t) for t in texts]
        want, before = [], 0
        for t in texts:
            want += [[a + before, b + before, p] for a, b, p in plain_runs(t, least_words, least_repeats)]
            before += len(t)
        got = find_runs(words, np.repeat(np.arange(len(texts)), sizes), least_words, least_repeats)
        assert got.tolist() == sorted(want, key=lambda r: (r[0], r[2]))


def test_repeats_are_taken_out_of_texts(spark):
    texts = [(1, "so  I said no no\nno no no no and left"), (2, None), (3, " "), (4, "é a b " * 9), (4, "é a b " * 9), (None, "x"), (5, "w " * 50_000)]
    got = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert [tuple(x) for x in got[1].runs] == [(3, 6, 1)] and got[1].collapsed == "so I said no and left"
    assert (got[2].n_words, got[2].runs, got[2].collapsed) == (0, [], "") == (got[3].n_words, got[3].runs, got[3].collapsed)
    assert got[4].collapsed == "é a b" and got[5].collapsed == "w" and got[None].collapsed == "x"
    digests = {r.doc_id: r for r in documents_runs(documents(spark, texts)).collect()}
    assert tuple(digests[4])[1:6] == (1, 0, 27, 3, 9000) and digests[2].start is None
    assert digests[4].runs_sha256 == hashlib.sha256(b"0,27,3\n").hexdigest()
    assert periodic_runs(documents(spark, [])).count() == 0


FORMS = {  # the usual forms as plain patterns, searched by Python
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(x) for x in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_seeds_equal_a_plain_search(spark):
    pick = random.Random(2)
    # Made-up fragments that join into valid and broken addresses and numbers.
    parts = ["a", "b@", "@", ".", "1", "22", "333", "+", "+1", " ", "-", "(", ")", "_", "x.y", "😀", "é", "\n", "4539 1488 0343 6467", "0", "a@b.c"]
    texts = [(k, "".join(pick.choices(parts, k=pick.randint(0, 50)))) for k in range(600)] + [(900, None), (901, "a" * 60_000 + "1" * 60_000)]
    got = {r.doc_id: r for r in documents_personal_data(documents(spark, texts)).collect()}
    for doc_id, text in texts:
        text = "" if doc_id == 901 else text or ""  # the long word has nothing to find, and a plain search of it is slow
        found = [(m.start(), k, m.end(), kind) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if is_valid(kind, m[0])]
        lines = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))
        counts = Counter(kind for *_, kind in found)
        assert tuple(got[doc_id])[1:6] == (*(counts[k] for k in FORMS), hashlib.sha256(lines.encode()).hexdigest())


def test_patterns_find_numbers_without_their_usual_form(spark):
    # Made-up phone numbers; some lack the country code and are known only by the words before them.
    texts = [(k, f"note {k}: please call me at +1 (212) 555-{1000 + k} soon") for k in range(8)]
    texts += [(20 + k, f"you may call me at (312) 555-{2000 + k}, or write") for k in range(4)]
    texts += [(40 + k, f"the order number is 99{k}88-{3000 + k} today") for k in range(6)]
    got = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    for doc_id, text in texts:
        found = [(text[s.start : s.end], s.kind, s.seed) for s in got[doc_id]]
        if doc_id < 20:
            assert found == [(text[text.index("+") : -5], "phone", True)]
        else:
            assert found == ([(text[text.index("(") : text.index(",")], "phone", False)] if doc_id < 40 else [])
    assert find_personal_data(documents(spark, [])).count() == 0


def test_span_checksums_equal_zlib():
    pick = np.random.default_rng(1)
    data = pick.integers(0, 256, 3000, dtype=np.uint8)
    starts = pick.integers(0, 2000, 800)
    ends = starts + np.r_[0, 64, 65, 128, 129, pick.integers(0, 1000, 795)]
    assert crc32_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def test_resampling_equals_a_plain_model(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeé0", k=pick.randint(1, 9))) for _ in range(90)] + ["y" * 300]
    texts = [(k, "-".join(pick.choices(words, k=pick.choice([3, 25, 80])))) for k in range(150)] + [(3, "A b. " * 30), (160, None), (161, ""), (None, "q " * 40)]
    target = [" ".join(pick.choices(words[:20], k=30)) for _ in range(9)] + [None]
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = lambda w: [zlib.crc32(x.encode()) % 10000 for x in [*w, *map(" ".join, zip(w, w[1:], strict=False))]]
    s, t = (Counter(b for text in some for b in features(split(text))) for some in ([x for _, x in texts], target))
    sums = [sum(x.values()) + 10000 for x in (s, t)]
    want = []
    for doc_id, text in texts:
        found = features(split(text))
        gains = [math.floor(1000 * math.log((t[b] + 1) * sums[0] / ((s[b] + 1) * sums[1]))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([doc_id, len(split(text)), len(found), weight, score, None])
    able = sorted((r for r in want if r[1] >= 20 and r[4] is not None), key=lambda r: (-r[4], r[0], r[3]))
    for rank, row in enumerate(able[: len(able) * 25 // 100], 1):
        row[5] = rank
    target = spark.createDataFrame([(x,) for x in target], "text string")
    got = importance_sample(documents(spark, texts), target).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))
    assert importance_sample(documents(spark, []), target).count() == 0
