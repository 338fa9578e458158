"""Joins with the state that was in force at a moment, and with the row just before another."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import micros_between, ts_lit


def _filled(columns: Sequence[str]) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c).isNotNull()
    return out


def with_end(states: DataFrame, keys: Sequence[str], start: str, tie: str) -> DataFrame:
    """Each state with ``until``, when the next one of its key starts; null for the last.

    Of states that start at once the one with the greatest ``tie`` counts: the others, and all
    but one of repeated rows, end as they start. States without a key or start are left out.
    """
    later = Window.partitionBy(*keys).orderBy(start, tie)
    return states.where(_filled([*keys, start])).withColumn("until", F.lead(start).over(later))


def join_as_of(
    events: DataFrame, states: DataFrame, keys: Sequence[str], at: str, start: str,
    how: str = "inner", pieces: int = 1,
) -> DataFrame:
    """Join each event with the state of its key that is in force at the time ``at``.

    ``states`` come from ``with_end``; only their keys may share names with columns of
    ``events``. At most one state matches, so no event is repeated. With ``pieces`` above 1 the
    events of a key are dealt over that many groups and its states copied to each, for keys
    that hold a large share of all events but few states. With ``how="left"`` events without a
    state stay; those without a key or time skip the shuffle.
    """
    right = states.withColumnsRenamed({k: f"_state_{k}" for k in keys})
    match = (F.col(at) >= F.col(start)) & (F.col("until").isNull() | (F.col(at) < F.col("until")))
    for k in keys:
        match = match & (F.col(k) == F.col(f"_state_{k}"))
    whole = events.where(_filled([*keys, at]))
    if pieces > 1:
        whole = whole.withColumn("_piece", F.pmod(F.xxhash64(at), F.lit(pieces)).cast("int"))
        # Spark expects the size of one copy, and would send all of them to every executor.
        right = right.withColumn(
            "_state_piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))).hint("merge")
        match = match & (F.col("_piece") == F.col("_state_piece"))
    extra = ["_piece", "_state_piece", "until", *(f"_state_{k}" for k in keys)]
    joined = whole.join(right, match, how).drop(*extra)
    if how == "left":
        rest = events.where(~_filled([*keys, at]))
        joined = joined.unionByName(rest, allowMissingColumns=True)
    return joined


def with_previous(
    rows: DataFrame, key: str, at: str, tie: str, columns: Sequence[str], hours: int,
    slice_days: int = 30,
) -> DataFrame:
    """Rows whose direct predecessor lies at most ``hours`` before them, with its columns.

    The predecessor is the row before in the order of ``at`` and ``tie`` among those of the same
    ``key``; its ``columns`` come as ``previous_<column>``. A key's rows are cut into slices of
    ``slice_days``, so a very long history is spread over many tasks. Each slice also gets the
    rows of the last ``hours`` before it, which is as far back as a predecessor can count.
    """
    hour = 3_600_000_000
    micros = micros_between(ts_lit(datetime(1970, 1, 1)), F.col(at))
    width = F.lit(slice_days * 24 * hour)
    own, reach = F.floor(micros / width), F.floor((micros + hours * hour) / width)
    dealt = rows.where(_filled([key, at])).withColumn("_own", own).withColumn(
        "_slice", F.explode(F.sequence(own, reach)))
    before = Window.partitionBy(key, "_slice").orderBy(at, tie)
    with_last = dealt.withColumns(
        {f"previous_{c}": F.lag(c).over(before) for c in dict.fromkeys([*columns, at])})
    near = micros_between(F.col(f"previous_{at}"), F.col(at)) <= F.lit(hours * hour)
    return with_last.where((F.col("_own") == F.col("_slice")) & near).drop("_own", "_slice")
