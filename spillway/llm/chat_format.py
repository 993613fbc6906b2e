"""Chat records of many layouts as one canonical list of turns, and as training text.

A record's layout is told by a hash of the nested paths that it fills among those a layout uses;
other fields do not matter, and the first layout that fits counts.  Each layout is a declarative
mapping from its fields to turns, so a table may mix prompt, instruction, message-list and
turn-per-row records.  The template marks every turn, and control strings
inside a text are escaped so that only the template's own marks remain.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

#: Control strings of common chat templates: an opening bracket and a rest without one.
_REST = r"(\|[^|<\[\\]*\|>|/?s>|/?SYS>|/?INST\])"
_PLAIN, _ESCAPED = r"([<\[])(\\*)" + _REST, r"([<\[])\\(\\*)" + _REST

#: Names of the same speaker in different data sets.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout fills always or sometimes, and the turns they give.

    ``turns`` pairs a role with a field; a role written ``@path`` is itself a field.  With
    ``each``, both are fields of the elements of that list.  ``order`` is the field that orders the
    records of a conversation, and a table without it has no records of the layout.
    """

    always: tuple[str, ...]
    sometimes: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    each: str | None = None
    order: str | None = None


_ASKED = {
    "instruction": (("system", "system"), ("user", "instruction"), ("user", "input"), ("user", "context")),
    "prompt": (("system", "system"), ("user", "prompt")),
}


def _task(asked: str, *answer: str) -> Layout:
    """A request with its answer, or without one."""
    turns = _ASKED[asked]
    return Layout((asked, *answer), tuple(f for _, f in turns if f != asked), (*turns, *(("assistant", f) for f in answer)))


#: In order of preference.  Requests without an answer come after those with one, so that no answer is passed over.
LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), (), (("@role", "content"),), each="messages"),
    Layout(("conversations[].from", "conversations[].value"), (), (("@from", "value"),), each="conversations"),
    Layout(("role", "turn"), ("text",), (("@role", "text"),), order="turn"),
    *(_task(asked, answer) for asked in _ASKED for answer in ("output", "response", "completion")),
    *(_task(asked) for asked in _ASKED),
    Layout((), ("turn", "role", "text"), (("@role", "text"),), order="turn"),
)


def _paths(name: str, kind: DataType) -> list[str]:
    """Paths of the fields nested in a column; ``[]`` steps into a list."""
    if isinstance(kind, ArrayType):
        return _paths(name + "[]", kind.elementType)
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in _paths(f"{name}.{f.name}", f.dataType)]
    return [name]


def _fits(layout: Layout, records: DataFrame, present: set[str]) -> Column:
    """Whether the hash of the layout's paths that a record fills is one of the layout's own."""
    optional = [p for p in layout.sometimes if p in present]
    columns: dict[str, list[str]] = {}
    for path in sorted((*layout.always, *optional)):
        columns.setdefault(path.split("[")[0], []).append(path)
    holds = lambda name: F.size(name) > 0 if isinstance(records.schema[name].dataType, ArrayType) else F.col(name).isNotNull()
    filled = [F.when(holds(name), F.lit(" ".join(paths))) for name, paths in columns.items()]
    hashes = [
        F.xxhash64(F.lit(" ".join(sorted((*layout.always, *extra)))))
        for n in range(len(optional) + 1) for extra in combinations(optional, n)
    ]
    return F.xxhash64(F.concat_ws(" ", *filled)).isin(*hashes)


def _turn(role: Column, text: Column, place: Column) -> Column:
    role = F.coalesce(role.cast("string"), F.lit(""))
    for name, common in ROLES.items():
        role = F.when(role == name, F.lit(common)).otherwise(role)
    return F.struct(place.alias("place"), role.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _turns(layout: Layout, present: set[str]) -> Column:
    """The mapping of a layout as a list of turns."""
    has = lambda name: F.col(name) if name in present else F.lit(None).cast("string")
    if layout.each:
        (role, text), items = layout.turns[0], F.col(layout.each)
        return F.transform(items, lambda x, i: _turn(x[role[1:]], x[text], i.cast("long")))
    if layout.order:
        (role, text), place = layout.turns[0], F.col(layout.order).cast("long")
        return F.array(_turn(has(role[1:]), has(text), place))
    given = [F.when(has(text).isNotNull(), _turn(F.lit(role), has(text), F.lit(k).cast("long"))) for k, (role, text) in enumerate(layout.turns)]
    return F.array_compact(F.array(*given))


def canonical_turns(records: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``turns``, a list of (place, role, text), and ``unread``.

    Records of a conversation may fill several rows.  Turns are ordered by place, then role and
    text; repeated records give repeated turns, and null roles and texts are empty.
    ``unread`` counts the records that fit no layout and so gave no turns.
    """
    turns = F.lit(None).cast("array<struct<place:long,role:string,text:string>>")
    present = {p for f in records.schema for p in _paths(f.name, f.dataType)}
    for layout in reversed(LAYOUTS):
        if present.issuperset((*layout.always, *([layout.order] if layout.order else []))):
            turns = F.when(_fits(layout, records, present), _turns(layout, present)).otherwise(turns)
    return (
        records.select(F.col(conversation), turns.alias("turns"))
        .groupBy(conversation)
        .agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"), F.count_if(F.col("turns").isNull()).alias("unread"))
    )


def escaped(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Add ``pieces``, the training text cut where the loss starts or stops, and ``formatted``, the whole.

    Each piece has its text and whether it counts for the loss, as the assistant's texts do.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    quiet = F.lit(False)
    cut = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)), quiet),
                piece(escaped(t["text"]), t["role"] == "assistant"),
                piece(F.lit(END), quiet),
            ),
        )
    )
    return conversations.withColumn("pieces", cut).withColumn("formatted", F.array_join("pieces.text", ""))


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted text as a list of (role, text)."""
    parts = F.transform(
        F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30), lambda x: F.split(F.left(x, F.length(x) - len(END)), r"<\|text\|>")
    )
    return F.transform(parts, lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text")))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format conversations and summarise what a reader finds in the output.

    Returns conv_id, n_turns, turns_sha256 (of every role and text, each with a line feed),
    loss_chars and loss_sha256 (of the text that counts for the loss) and formatted_chars.
    n_turns is null where a record of the conversation fits no layout.
    """
    chats = format_chats(canonical_turns(records))
    heard = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"]))
    read = chats.select("conv_id", "unread", "formatted", read_chats(F.col("formatted")).alias("read"), F.array_join(heard, "").alias("loss"))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.when(F.col("unread") == 0, F.size("read").cast("long")).alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
