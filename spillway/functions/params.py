"""Request-parameter summaries for audit rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request parameters kept in an egress summary, in output order.
KEPT_PARAM_KEYS = ("path", "name", "full_name_arg", "securable_type", "operation")


def summarize_params(params: Column, keys: tuple[str, ...] = KEPT_PARAM_KEYS) -> Column:
    """JSON text of the kept keys present in a ``map<string,string>``.

    Keys appear in the fixed order above, null values stay JSON null, other
    keys are dropped, and a null or empty map gives ``{}``.  The map is built
    from the key list rather than filtered, so the input order of the map
    does not leak into the output.
    """
    entries = F.transform(
        F.array(*[F.lit(k) for k in keys]),
        lambda k: F.when(
            F.coalesce(F.map_contains_key(params, k), F.lit(False)),
            F.struct(k.alias("key"), F.element_at(params, k).alias("value")),
        ),
    )
    present = F.filter(entries, lambda e: e.isNotNull())
    return F.to_json(F.map_from_entries(present))


def parse_params(text: Column) -> Column:
    """JSON object text to ``map<string,string>``; anything else is null.

    Non-string values become their JSON text and JSON null stays null.  The parser ignores what follows a complete
    value, so the text is read as the first element of a list that a second, known one must end.
    """
    end = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), end, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(parsed) == 2) & (F.element_at(F.get(parsed, 1), "end") == end), F.get(parsed, 0))
