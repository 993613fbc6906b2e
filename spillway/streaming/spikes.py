"""Usage spikes found while the audit log streams in.

A stateful operator keeps every key's daily counts.  When calls arrive, late ones included, the days that
they can change are scored anew: their own day and the days whose baseline holds it.  Alerts go out as
updates: a day that is or was a spike is reported with its present score, so that a later update replaces
or withdraws an earlier one.

All actions of a caller in one service form one group, because handing a group to Python costs more than scoring it.
Groups of whole callers would be fewer still, but a busy caller's would all be one task's work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.usage import KEYS, printed_keys
from .detectors import newest_per_group

KEY_FIELDS = "email string, service_name string, action_name string"
ALERT_FIELDS = (
    f"event_date date, {KEY_FIELDS}, call_count bigint, baseline_mean double, baseline_stddev double, zscore double, is_spike boolean"
)
# One entry per action in each array; the inner arrays have one per active day.
STATE_FIELDS = "actions array<string>, days array<array<int>>, calls array<array<bigint>>"


def _plain(key: Any) -> str | None:
    """A key's text, or None for any of the marks by which pandas tells a missing one."""
    return None if pd.isna(key) else key


def count_calls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Calls per key and day of each Arrow batch, so that a busy caller sends few rows to the task that keeps its history."""
    for rows in batches:
        yield rows.groupby([*KEYS, "day"], dropna=False, sort=False).size().reset_index(name="calls")


def score_day(counts: dict[int, int], day: int, baseline_days: int, threshold: float) -> tuple[float, float, float, bool]:
    """Baseline mean and sample spread, z-score and spike flag of one day against the active days before it."""
    before = [counts[d] for d in range(day - baseline_days, day) if d in counts]
    mean = running = squares = 0.0
    # The spread is accumulated day by day, so that scores agree to the last digit with those of the batch report.
    for n, calls in enumerate(before, 1):
        delta = calls - running
        running += delta / n
        squares += delta * (delta - delta / n)
    if before:
        mean = sum(before) / len(before)
    spread = math.sqrt(squares / (len(before) - 1)) if len(before) > 1 else 0.0
    z = (counts[day] - mean) / spread if spread > 0 else 0.0
    return mean, spread, z, spread > 0 and z > threshold


def spike_updates(audit: DataFrame, baseline_days: int = 14, threshold: float = 3.0) -> DataFrame:
    """Alerts on days of a key with far more calls than its previous ``baseline_days`` days, as updates.

    Keys are the raw values, null being its own.  Rows without a date take no part.  There is no watermark:
    a row of any age raises its own day's count.  The state of a caller in a service is one count per
    action and active day, however many calls there are.
    """

    def rescore(group: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        email, service = map(_plain, group)
        counts = {action: dict(zip(days, calls)) for action, days, calls in zip(*state.get)} if state.exists else {}
        arrived: dict[str | None, dict[int, int]] = {}
        for rows in batches:
            for action, day, calls in zip(*(rows[c].tolist() for c in ("action_name", "day", "calls"))):
                days = arrived.setdefault(_plain(action), {})
                days[day] = days.get(day, 0) + calls
        alerts = []
        for action, added in arrived.items():
            old = counts.get(action, {})
            new = counts[action] = old | {day: old.get(day, 0) + calls for day, calls in added.items()}
            for day in sorted({later for d in added for later in range(d, d + baseline_days + 1)} & new.keys()):
                score = score_day(new, day, baseline_days, threshold)
                if score[3] or (day in old and score_day(old, day, baseline_days, threshold)[3]):
                    alerts.append((pd.Timestamp(day, unit="D").date(), email, service, action, new[day], *score))
        state.update((list(counts), [list(c) for c in counts.values()], [list(c.values()) for c in counts.values()]))
        if alerts:
            yield pd.DataFrame(alerts, columns=["event_date", *KEYS, "call_count", "baseline_mean", "baseline_stddev", "zscore", "is_spike"])

    calls = audit.where(F.col("event_date").isNotNull()).select(
        F.col("user_identity.email").alias("email"), "service_name", "action_name", F.unix_date("event_date").alias("day")
    )
    counted = calls.mapInPandas(count_calls, f"{KEY_FIELDS}, day int, calls bigint")
    return counted.groupBy("email", "service_name").applyInPandasWithState(rescore, ALERT_FIELDS, STATE_FIELDS, "update", GroupStateTimeout.NoTimeout)


def current_spikes(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that hold after all updates written so far."""
    newest = newest_per_group(spark, sink, ["event_date", *KEYS]).where("is_spike")
    return newest.select(
        "event_date", *printed_keys(), "call_count", "baseline_mean", "baseline_stddev", "zscore", "is_spike"
    )
