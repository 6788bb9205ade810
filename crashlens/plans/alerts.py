"""Days on which a department's road deaths had built up well above their usual level.

Deaths beyond one and a half times the usual daily number add to an excess, quieter days take from it, and
an alert is raised when it passes a threshold.  That catches one disaster as well as weeks of slightly
too many deaths, which no single day's count would show.

The excess is kept in whole numbers, as multiples of half a death per day of the period, so it is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.profiles import combine

THRESHOLD = 3
ALERT = "struct<date_alert:date,since:date,n_killed:bigint,excess:bigint>"


def _alerts(days: Column, usual: Column, unit: int, threshold: int) -> Column:
    """Alerts of one department from its ``days`` with deaths, in order.

    Only such a day can raise the excess.  Between two of them it falls by the same amount a day.
    """
    allowed = 3 * usual
    start = F.struct(F.lit(0).cast("long").alias("excess"), F.lit(None).cast("date").alias("since"), F.lit(0).cast("long").alias("n_killed"),
                     F.lit(None).cast("date").alias("last"), F.array().cast(f"array<{ALERT}>").alias("alerts"))

    def add(state: Column, day: Column) -> Column:
        quiet = F.coalesce(F.datediff(day["date"], state["last"]) - 1, F.lit(0))
        left = F.greatest(state["excess"] - allowed * quiet, F.lit(0).cast("long"))
        goes_on = left > 0
        excess = F.greatest(left + 2 * unit * day["n_killed"] - allowed, F.lit(0).cast("long"))
        since = F.when(goes_on, state["since"]).otherwise(day["date"])
        killed = F.when(goes_on, state["n_killed"]).otherwise(F.lit(0)) + day["n_killed"]
        alert = F.struct(day["date"].alias("date_alert"), since.alias("since"), killed.alias("n_killed"), excess.alias("excess"))
        raised = excess > 2 * unit * threshold
        return F.struct(F.when(raised, F.lit(0)).otherwise(excess).cast("long").alias("excess"), since.alias("since"), killed.alias("n_killed"),
                        day["date"].alias("last"), F.when(raised, F.concat(state["alerts"], F.array(alert))).otherwise(state["alerts"]).alias("alerts"))

    return F.aggregate(days, start, add, lambda state: state["alerts"])


def department_death_alerts(outcomes: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row per alert: department, day, first day of the build-up, deaths since then, excess and usual deaths a day.

    ``outcomes`` has ``dep``, ``date_accident`` and person counts; rows without a date are left out.  The period runs from the
    first to the last accident of all departments, and days without accidents count.  After an alert the excess starts from 0.
    """
    dated = outcomes.where(F.col("date_accident").isNotNull())
    # Two dates, whatever the size of the table.
    first, last = dated.agg(F.min("date_accident"), F.max("date_accident")).first()
    n_days = (last - first).days + 1 if first else 1
    per_day = combine(dated, ["dep", F.col("date_accident").alias("date")], ["n_killed"]).where("n_killed > 0")
    # At most one entry per day of the period.
    days = F.sort_array(F.collect_list(F.struct("date", "n_killed")))
    usual = per_day.groupBy("dep").agg(days.alias("days"), F.sum("n_killed").alias("total"))
    found = usual.select("dep", (F.col("total") / n_days).alias("usual"), F.inline(_alerts(F.col("days"), F.col("total"), n_days, threshold)))
    return found.select("dep", "date_alert", "since", "n_killed", (F.col("excess") / (2 * n_days)).alias("excess"), "usual")
