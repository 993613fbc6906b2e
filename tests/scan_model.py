"""A plain-Python model of the code scan, used as the brute-force check."""

from __future__ import annotations

import datetime as dt
import re

MARKER = "# COMMAND ----------"
MAGIC = "# MAGIC "
INTERNAL = ("localhost", "127.0.0.1", "databricks.com", "azuredatabricks.net")
LINK = re.compile(r"https?://([^/:?#\s'\"`)\]>]*)")


def modified(ms):
    return None if ms in (None, 0) else ms


def inventory(sources, since=None, max_bytes=5_000_000, root="/"):
    since_ms = None if since is None else since.timestamp() * 1000
    out = []
    for s in sources:
        if s["object_type"] != "NOTEBOOK":
            continue
        r = root.rstrip("/")
        if r and not (s["path"] == r or s["path"].startswith(r + "/")):
            continue
        m = modified(s["modified_at"])
        if since_ms is not None and m is not None and m <= since_ms:
            continue
        text = (s["content"] or b"").decode("utf-8", "replace")
        n = len(text.encode("utf-8"))
        if n > max_bytes:
            continue
        ts = None if m is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m)
        out.append(
            dict(object_id=s["object_id"], path=s["path"], language=s["language"] or "UNKNOWN",
                 modified_at=ts, n_bytes=n, text=text)
        )
    return out


def lines(inv):
    for src in inv:
        cell = 1
        for no, line in enumerate(src["text"].splitlines(), 1):
            if line.strip() == MARKER:
                cell += 1
                continue
            if line.startswith(MAGIC):
                line = line[len(MAGIC):]
            yield src, cell, no, line


def findings(inv, rules, snippet_chars=200):
    compiled = [(r, re.compile(r["pattern"])) for r in sorted(rules, key=lambda r: r["rule_id"])]
    out = []
    for src, cell, no, line in lines(inv):
        for rule, rx in compiled:
            if rx.search(line):
                out.append(
                    (src["path"], src["language"], src["object_id"], src["modified_at"], cell, no,
                     rule["category"], rule["rule_name"], rule["severity"], line.strip()[:snippet_chars])
                )
    return out


def external_hosts(line):
    seen = []
    for h in LINK.findall(line):
        h = h.lower()
        internal = h in INTERNAL or h.endswith(".databricks.com") or h.endswith(".azuredatabricks.net")
        if h and not internal and h not in seen:
            seen.append(h)
    return seen
