"""Source texts cut into numbered lines or whole statements.

A statement runs on while a bracket or a triple-quoted string is open at a line's end, at most to the end of its
cell, so that a rule can find a call chain written over several lines.  Brackets inside strings and comments do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import cell_bounds, cells_of, marker_positions, split_lines, strip_magic


def explode_cells(inventory: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cell: object_id, the ``keep`` columns, cell_no, _first (lines of the source before it) and _cell_lines.

    Cells are numbered inside each source row (see ``cells_of``).  Each step is its own projection so
    the split and the marker search run once per source.
    """
    base = ["object_id", *keep]
    step = inventory.select(*base, split_lines(F.col("text")).alias("_lines"))
    step = step.select(*base, "_lines", marker_positions(F.col("_lines")).alias("_marks"))
    step = step.select(*base, "_lines", cell_bounds(F.col("_lines"), F.col("_marks")).alias("_b"))
    cells = step.select(*base, F.explode(cells_of(F.col("_lines"), F.col("_b"))).alias("c"))
    return cells.select(*base, "c.cell_no", F.col("c.first").alias("_first"), F.col("c.lines").alias("_cell_lines"))


def explode_lines(inventory: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-marker line: object_id, cell_no, line_no, line.

    Marker lines count for line numbers but produce no row, and one magic prefix is removed from every line.  The
    cell is unpacked before its lines are exploded: a generator copies the columns it passes through into
    every output row, so it must pass only scalars, never the cell's line array.
    """
    base = ["object_id", *keep]
    lines = explode_cells(inventory, keep).select(
        *base, "cell_no", "_first", F.posexplode("_cell_lines").alias("_pos", "_raw")
    )
    return lines.select(
        *base,
        "cell_no",
        (F.col("_first") + F.col("_pos") + 1).cast("int").alias("line_no"),
        strip_magic(F.col("_raw")).alias("line"),
    )


# Possessive quantifiers keep the search linear and free of recursion on long texts.


def _string(quote: str) -> str:
    """A triple-quoted string, or one that ends with its line at the latest; an unclosed one runs to the end."""
    long = rf"{quote * 3}(?:[^{quote}\\]++|\\[\s\S]?+|{quote}(?!{quote * 2}))*+(?:{quote * 3}|\z)"
    short = rf"{quote}(?:[^{quote}\\\n]++|\\[^\n])*+(?:{quote}|\\?+(?=\n|\z))"
    return f"{long}|{short}"


_UNREAD = rf"""{_string('"')}|{_string("'")}|#[^\n]*+"""

# Lines up to the first line feed outside a string; each line ends with a line feed.
_LINES = rf"""(?=[\s\S])(?:{_UNREAD}|[^\n'"#]++)*+(?:\n|\z)"""


def _unmatched(text: Column) -> Column:
    """How many brackets a text closes that it did not open, and how many it leaves open."""
    brackets = F.translate(F.regexp_replace(text, rf"""{_UNREAD}|[^\[\](){{}}'"#]++""", ""), "[{]}", "(())")
    zero = F.struct(F.lit(0).alias("closed"), F.lit(0).alias("opened"))
    step = lambda n, b: F.struct(
        (n["closed"] + ((b == ")") & (n["opened"] == 0)).cast("int")).alias("closed"),
        F.when(b == "(", n["opened"] + 1).otherwise(F.greatest(n["opened"] - 1, F.lit(0))).alias("opened"),
    )
    return F.when(brackets == "", zero).otherwise(F.aggregate(F.split(brackets, ""), zero, lambda n, b: F.when(b == "", n).otherwise(step(n, b))))


def explode_statements(inventory: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per statement: object_id, the ``keep`` columns, cell_no, line_no, last_line and line (its lines joined by line feeds).

    Lines that strings hold together are cut out as one piece.  How deep the brackets are after each piece is a running sum,
    never below zero, over the pieces of a cell; one cell's text, limited by the size of a source, meets in one task.
    """
    base = ["object_id", *keep, "cell_no"]
    text = F.concat(F.array_join(F.transform("_cell_lines", strip_magic), "\n"), F.lit("\n"))
    pieces = (
        explode_cells(inventory, keep).where(F.size("_cell_lines") > 0)
        .select(*base, "_first", text.alias("text"))
        .select(*base, "_first", F.posexplode(F.regexp_extract_all("text", F.lit(_LINES), F.lit(0))).alias("_at", "piece"))
        .withColumn("_n", F.length("piece") - F.length(F.replace("piece", F.lit("\n"))))
        .withColumn("_brackets", _unmatched(F.col("piece")))
    )
    cell = Window.partitionBy("object_id", "cell_no").orderBy("_at")
    past = cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = cell.rowsBetween(Window.unboundedPreceding, -1)
    closed, opened = F.col("_brackets.closed"), F.col("_brackets.opened")
    depth = F.col("_sum") - F.least(F.lit(0), F.min(F.col("_sum") - opened).over(past))
    joined = (
        pieces.withColumn("_sum", F.sum(opened - closed).over(past))
        .withColumn("_depth", depth)
        .withColumn("_statement", F.coalesce(F.count_if(F.col("_depth") == 0).over(before), F.lit(0)))
        .withColumn("_line", F.col("_first") + F.sum("_n").over(past))
        .groupBy(*base, "_statement")
        .agg(
            (F.min(F.col("_line") - F.col("_n")) + 1).cast("int").alias("line_no"),
            F.max("_line").cast("int").alias("last_line"),
            F.array_sort(F.collect_list(F.struct("_at", "piece"))).alias("_pieces"),
        )
    )
    whole = F.array_join(F.transform("_pieces", lambda p: p["piece"]), "")
    return joined.withColumn("_whole", whole).select(
        *base, "line_no", "last_line", F.substring("_whole", F.lit(1), F.length("_whole") - 1).alias("line")
    )
