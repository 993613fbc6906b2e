"""Text expressions for source code: lines, cells, trimming and snippets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line separators of source text: CR LF as one, then LF, CR, VT, FF, the three
# ASCII group separators 0x1C-0x1E, NEL, LINE SEPARATOR and PARAGRAPH SEPARATOR.
LINE_SEPARATOR = r"\r\n|[\n\r\u000B\u000C\u001C\u001D\u001E\u0085\u2028\u2029]"

# A cell boundary in exported notebook source, compared after trimming.
CELL_MARKER = "# COMMAND ----------"

# The single-character separators of the list above.
SEPARATOR_CHARS = ("\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x85", "\u2028", "\u2029")

# Prefix that exported non-Python cells carry on every line.
MAGIC_PREFIX = "# MAGIC "

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing white space in the Unicode sense.

    Spark's ``trim`` removes only the space character; non-breaking spaces,
    tabs and the like must go too.
    """
    return F.regexp_replace(col, _EDGE_SPACE, "")


def split_lines(text: Column) -> Column:
    """Split text into an array of lines.

    A separator at the very end starts no extra empty line and empty text has
    no lines, so the result agrees with the usual "split into lines" rule.
    """
    n = F.length(text)
    body = (
        F.when(text.endswith("\r\n"), text.substr(F.lit(1), n - 2))
        .when(text.substr(n, F.lit(1)).isin(*SEPARATOR_CHARS), text.substr(F.lit(1), n - 1))
        .otherwise(text)
    )
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_SEPARATOR, -1)
    )


def is_cell_marker(line: Column) -> Column:
    """A marker line once its edge white space is removed.

    The plain substring test comes first so the trimming regex only runs on
    the few lines that can be markers.
    """
    return F.when(line.contains(CELL_MARKER), unicode_trim(line) == F.lit(CELL_MARKER)).otherwise(
        F.lit(False)
    )


def strip_magic(line: Column) -> Column:
    """Drop one leading magic prefix (exactly eight characters)."""
    n = len(MAGIC_PREFIX)
    return F.when(line.startswith(MAGIC_PREFIX), F.substring(line, n + 1, 1 << 30)).otherwise(line)


def snippet(line: Column, chars: int) -> Column:
    """Trimmed line cut to its first ``chars`` code points."""
    return F.substring(unicode_trim(line), 1, chars)


def marker_positions(lines: Column) -> Column:
    """0-based positions of the cell-marker lines in an array of lines."""
    return F.filter(
        F.transform(lines, lambda ln, i: F.when(is_cell_marker(ln), i).otherwise(F.lit(-1))),
        lambda i: i >= 0,
    )


def cell_bounds(lines: Column, marks: Column) -> Column:
    """Marker positions framed by -1 and the line count: cell k lies between
    entries k and k+1."""
    return F.concat(F.array(F.lit(-1)), marks, F.array(F.size(lines)))


def cells_of(lines: Column, bounds: Column) -> Column:
    """Group an array of lines into cells without leaving the row.

    Returns ``array<struct<cell_no:int, first:int, lines:array<string>>>``:
    one entry per cell, where ``first`` is the 0-based position of the cell's
    first line in the file and marker lines belong to no cell.  Each line is
    copied once, so the cost is linear in the file size and no shuffle is
    needed to number lines and cells.  ``lines`` and ``bounds`` should be
    plain columns (projected beforehand), because a lambda re-evaluates any
    expression it refers to on every call.
    """

    def cell(k: Column) -> Column:
        lo = F.get(bounds, k)
        hi = F.get(bounds, k + 1)
        return F.struct(
            (k + 1).cast("int").alias("cell_no"),
            (lo + 1).cast("int").alias("first"),
            F.slice(lines, lo + 2, hi - lo - 1).alias("lines"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(bounds) - 2), cell)
