"""Periods in which a term is used far more than usual.

Each day is either calm, when the term has its usual share ``p`` of all words,
or bursting, when it has twice that share. Going from calm to bursting costs
the logarithm of the number of days, so a burst must explain the counts that
much better. The best labelling of all days is found in one pass over the days
on which the term occurs: bursts begin and end on such days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Differences below this are ties, which fewer bursting days decide.
TIE = 1e-9

# The state of the pass holds two labellings of the days so far. In `calm`, any burst is over: its gain over
# calm days only, its number of bursting days and its bursts. In `open`, a burst goes on: gain and days are
# what the day's own `gain` and `day` must be added to. `base` is the gain before the burst's first day.
RUN = "struct<first: bigint, last: bigint, strength: double>"
STATE = f"""struct<gain: double, days: bigint, runs: array<{RUN}>,
  open: struct<gain: double, days: bigint, first: bigint, base: double, runs: array<{RUN}>>>"""


def _open_burst(state, day):
    """The better of the burst that goes on and one that begins on ``day``."""
    gain = state["gain"] - day["toll"] - day["base"]
    days = state["days"] - day["day"] + 1
    fresh = F.struct(
        gain.alias("gain"), days.alias("days"), day["day"].alias("first"), day["base"].alias("base"), state["runs"].alias("runs")
    )
    old = state["open"]
    better = (gain > old["gain"] + TIE) | ((gain >= old["gain"] - TIE) & (days < old["days"]))
    return F.when(old.isNull() | better, fresh).otherwise(old)


def _next_day(state, day):
    """The state after ``day``: its burst may end there if that beats staying calm."""
    burst = _open_burst(state, day)
    gain, days = burst["gain"] + day["gain"], burst["days"] + day["day"]
    run = F.struct(
        burst["first"].alias("first"), day["day"].alias("last"), (day["gain"] - burst["base"]).alias("strength")
    )
    ended = F.struct(gain.alias("gain"), days.alias("days"), F.concat(burst["runs"], F.array(run)).alias("runs"), burst.alias("open"))
    stayed = F.struct(state["gain"].alias("gain"), state["days"].alias("days"), state["runs"].alias("runs"), burst.alias("open"))
    better = (gain > state["gain"] + TIE) | ((gain >= state["gain"] - TIE) & (days < state["days"]))
    return F.when(better, ended).otherwise(stayed).cast(STATE)


def term_bursts(terms: DataFrame) -> DataFrame:
    """``(term, start_day, end_day, strength)`` from one row an occurrence with its ``term`` and ``day``.

    Only days with terms count, so a date without any doesn't end a burst.
    ``strength`` is how much better the burst explains its days than calm
    would. Terms that make up half of all words or more are left out.
    """
    counts = terms.groupBy("term", "day").agg(F.count("*").alias("n"))
    # One row for each day of the calendar: small enough for one task and for a broadcast.
    in_order = Window.orderBy("date")
    days = counts.groupBy(F.col("day").alias("date")).agg(F.sum("n").alias("words")).select(
        "date", "words", F.row_number().over(in_order).cast("bigint").alias("day"), F.sum("words").over(in_order).alias("so_far")
    )
    size = days.agg(F.max("so_far").alias("all_words"), F.log(F.count("*").cast("double")).alias("toll"))
    seen = counts.withColumnRenamed("day", "date").join(F.broadcast(days), "date")
    seen = seen.withColumn("uses", F.sum("n").over(Window.partitionBy("term").orderBy("day")))
    by_term = seen.groupBy("term").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("day", "n", "words", "so_far", "uses"))).alias("days")
    ).crossJoin(F.broadcast(size)).where("2 * n < all_words")

    # Gains up to a day: each use of the term is twice as likely in a burst, each other word a little less.
    other = "ln((all_words - 2 * n) / (all_words - n))"
    gains = F.expr(f"""transform(days, d -> named_struct(
        'day', d.day, 'toll', toll, 'gain', d.uses * ln(2) + (d.so_far - d.uses) * {other},
        'base', (d.uses - d.n) * ln(2) + (d.so_far - d.words - d.uses + d.n) * {other}))""")
    start = F.expr(f"cast(named_struct('gain', 0D, 'days', 0L, 'runs', array(), 'open', null) AS {STATE})")
    runs = by_term.select("term", gains.alias("days")).select(
        "term", F.inline(F.aggregate("days", start, _next_day, lambda state: state["runs"]))
    )
    dates = days.select("day", "date")
    return (
        runs.join(F.broadcast(dates.toDF("first", "start_day")), "first")
        .join(F.broadcast(dates.toDF("last", "end_day")), "last")
        .select("term", "start_day", "end_day", "strength")
    )
