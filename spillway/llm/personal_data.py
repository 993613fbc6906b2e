"""Personal data in texts: fixed forms, and more found by the words that stand before them.

E-mail addresses, IP addresses, payment card and phone numbers in their usual form are seeds.  The words
before a seed are a lexical pattern; the pattern also stands before other strings that look like identifiers.
Patterns and strings form a graph, on which confidence spreads from the seeds for some rounds: a pattern is as good as the
share of strings after it that are of one kind, a string as good as the patterns before it.  Strings that
mostly follow high-confidence patterns are personal data too, such as a phone number without its country code.

Everything is done by SQL functions; no text goes to Python.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.session import new_work_dir

#: Form of each kind of seed, in output order, with the character that a text must hold to have any.  Possessive
#: quantifiers and look-behinds change no match; they keep the search linear in long words.
FORMS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = list(FORMS)

#: Strings that may be identifiers of another form: alphanumeric parts, each with a digit, close together.
_OTHER = r"(?<![A-Za-z0-9])\(?+[A-Za-z]*+[0-9][A-Za-z0-9]*+(?:[\x20()._@/+-]{1,2}[A-Za-z]*+[0-9][A-Za-z0-9]*+)*+"
_OTHER_DIGITS = 5

#: The pattern before a string: up to two words within so many characters.
_BEFORE_CHARS = 60
_BEFORE = r"(?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*$"

_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _luhn(digits: Column) -> Column:
    """Whether at most 19 digits pass the Luhn test."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    figures = [F.substring(doubled if k % 2 else padded, 19 - k, 1).cast("int") for k in range(19)]
    return reduce(add, figures) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & _luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(F.length(digits) >= _OTHER_DIGITS)
    )


def _matches(kind: str, sign: str, form: str) -> Column:
    """All matches of a form in ``text``, each with the length of the text since the match before and its last words."""
    text = F.col("text")
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"), F.split(text, form, -1).alias("gap"))
    rows = F.transform(
        F.filter(pairs, lambda x: x["value"].isNotNull()),
        lambda x: F.struct(
            F.lit(kind).alias("kind"), x["value"].alias("value"), F.length(x["gap"]).alias("gap"),
            F.substring(x["gap"], -_BEFORE_CHARS, _BEFORE_CHARS).alias("before"),
        ),
    )
    return F.when(text.contains(sign) if sign else text.rlike("[0-9]"), rows).otherwise(F.array())


def _pattern(before: Column) -> Column:
    """The last words before a string, lower-cased, with one space for white space and 0 for every number; or null."""
    words = F.lower(F.regexp_replace(F.regexp_extract(before, _BEFORE, 0), r"[\x20\x09-\x0D]+", " "))
    return F.nullif(F.regexp_replace(words, "[0-9]+", "0"), F.lit(""))


def _places(texts: DataFrame) -> DataFrame:
    """row, kind, value, pattern, start and end of every seed, and of every other string that overlaps none."""
    order, in_row = Window.partitionBy("row", "kind").orderBy("at"), Window.partitionBy("row").orderBy("start")
    found = (
        texts.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("at", "match")).select("row", "at", "match.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(order))
        .withColumn("start", F.col("end") - F.length("value"))
        .where(_is_valid(F.col("kind"), F.col("value")))
    )
    seed = F.col("kind") != "other"
    earlier = F.max(F.when(seed, F.col("end"))).over(in_row.rangeBetween(Window.unboundedPreceding, 0))
    later = F.min(F.when(seed, F.col("start"))).over(in_row.rangeBetween(1, Window.unboundedFollowing))
    alone = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    return found.withColumn("alone", alone).where(seed | F.col("alone")).select(
        "row", "kind", F.lower("value").alias("value"), _pattern(F.col("before")).alias("pattern"), "start", "end"
    )


def _discovered(places: DataFrame, rounds: int, least: float) -> DataFrame:
    """value and kind of the other strings that mostly follow high-confidence patterns of a kind."""
    edges = places.where("pattern is not null").select("pattern", "value", "kind").distinct()
    strings = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    seeds = edges.where("kind <> 'other'").groupBy("pattern", "kind").agg(F.count("*").cast("double").alias("mass")).join(strings, "pattern")
    others = edges.where("kind = 'other'").select("pattern", "value").join(strings, "pattern")
    patterns_of = others.groupBy("value").agg(F.count("*").alias("patterns"))
    others = others.join(patterns_of, "value")

    confidence = (F.sum("mass") / (F.max("strings") + 1)).alias("confidence")
    patterns = seeds.groupBy("pattern", "kind").agg(confidence)
    for _ in range(rounds):
        trusted = others.join(patterns, "pattern").groupBy("value", "kind").agg((F.sum("confidence") / F.max("patterns")).alias("mass"))
        spread = others.join(trusted, "value").select("pattern", "kind", "mass", "strings")
        patterns = seeds.unionByName(spread).groupBy("pattern", "kind").agg(confidence)
    good = patterns.where(F.col("confidence") >= least)
    return (
        others.join(good, "pattern").groupBy("value", "kind").agg(F.count("*").alias("good"), F.max("patterns").alias("patterns"))
        .where("2 * good > patterns")
        .select("value", "kind")
    )


def find_personal_data(documents: DataFrame, *, rounds: int = 3, least_confidence: float = 0.7) -> DataFrame:
    """Find personal data in every whole text.

    Reads doc_id and text and ignores other columns.  Returns one row per input row: doc_id and spans, an
    array of start, place of the kind in ``KINDS``, end, kind and seed, in this order; places count
    code points, and ``end`` is exclusive.  Spans of one kind never overlap.  A seed has the usual form of its kind:
    IP numbers up to 255, cards of 14 to 19 digits that pass the Luhn test, phone numbers of 10 to 15 digits.  Other
    spans are strings with at least five digits that overlap no seed and follow patterns of at least
    ``least_confidence`` after ``rounds`` rounds, in more than half of the contexts they have anywhere.

    A null or blank text has no spans.  Repeated ids and texts are treated alike, row by row; copies of a text
    count once as evidence, because a pattern's strings are counted distinct.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "personal-data")
    forms = [_matches(kind, sign, form) for kind, (sign, form) in FORMS.items()] + [_matches("other", "", _OTHER)]
    # Rows are numbered and written before anything is shuffled by those numbers.
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*forms).alias("matches")
    ).write.parquet(f"{folder}/matches")
    match = "struct<kind: string, value: string, gap: int, before: string>"
    texts = spark.read.schema(f"row long, doc_id long, matches array<{match}>").parquet(f"{folder}/matches")
    _places(texts).write.parquet(f"{folder}/places")
    places = spark.read.schema("row long, kind string, value string, pattern string, start long, end long").parquet(f"{folder}/places")

    seeds = places.where("kind <> 'other'").withColumn("seed", F.lit(True))
    more = places.where("kind = 'other'").drop("kind").join(_discovered(places, rounds, least_confidence), "value").withColumn("seed", F.lit(False))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    spans = seeds.unionByName(more).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "end", "kind", "seed"))).alias("spans")
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return texts.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def documents_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document, as counts and digests.

    Returns doc_id, n_email, n_ip, n_card and n_phone (seeds of each kind), base_sha256 (digest of the seeds) and spans (all spans
    as text: kind:start:end, joined by commas).
    """
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    seeds = F.filter("spans", lambda x: x["seed"])
    kinds = F.transform(seeds, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(documents).select("doc_id", *counts, F.sha2(line(seeds), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
