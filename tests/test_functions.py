import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.functions import (
    calendar_date,
    decimal_comma,
    exact_mean,
    exact_percent,
    leading_integer,
    leading_integer_is_malformed,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_leading_integer_reads_text_before_colon(spark):
    values = ["17:30", "1730", "0005", " 8:05", "xx:10", "17h05", "24:00", "-1:00", "+7:00", None, "", "99999999999:00"]
    got = one_column(spark, values, "t string", leading_integer("t"))
    assert got == [17, 1730, 5, 8, None, None, 24, -1, 7, None, None, None]


def test_malformed_hour_flags_only_present_unreadable_text(spark):
    got = one_column(spark, ["17:30", "xx:10", None, "24:00"], "t string", leading_integer_is_malformed("t"))
    assert got == [False, True, False, False]


def test_decimal_comma(spark):
    values = ["45,1234567", "-3,5", "2.25", "n/a", "0,0", None, "1e5", " 4,5 ", ",5"]
    got = one_column(spark, values, "t string", decimal_comma("t"))
    assert got == [45.1234567, -3.5, 2.25, None, 0.0, None, None, 4.5, 0.5]


def test_calendar_date_rejects_impossible_days(spark):
    df = spark.createDataFrame(
        [(2022, 2, 30), (2022, 4, 31), (2022, 12, 31), (None, 1, 1), (2024, 2, 29), (2022, 13, 1), (2022, 0, 1)],
        "y int, m int, d int",
    )
    got = [r[0] for r in df.select(calendar_date("y", "m", "d")).collect()]
    assert got == [None, None, dt.date(2022, 12, 31), None, dt.date(2024, 2, 29), None, None]


@pytest.mark.parametrize(
    "k,n,expected",
    [(23, 160, 14.38), (201, 20000, 1.01), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0), (5, 5, 100.0), (3, 0, None),
     (74, 1249, 5.92), (2805, 103759, 2.70), (283, 11071, 2.56), (107, 1748, 6.12), (227, 10971, 2.07),
     (618, 16421, 3.76), (241, 126662, 0.19)],
)
def test_exact_percent_rounds_half_up(spark, k, n, expected):
    got = spark.createDataFrame([(k, n)], "k long, n long").select(exact_percent("k", "n")).first()[0]
    assert got == expected


def test_cumulative_shares_of_published_counts(spark):
    # Running death counts against a total of 3,550 give the published cumulative shares.
    running = [117, 117 + 97, 117 + 97 + 87, 117 + 97 + 87 + 74, 117 + 97 + 87 + 74 + 73]
    df = spark.createDataFrame([(r, 3550) for r in running], "k long, n long")
    assert [r[0] for r in df.select(exact_percent("k", "n")).collect()] == [3.30, 6.03, 8.48, 10.56, 12.62]


def test_exact_mean_is_symmetric_around_zero(spark):
    df = spark.createDataFrame([(310, 5), (-310, 5), (1, 20), (-1, 20), (7, 0)], "s long, c long")
    assert [r[0] for r in df.select(exact_mean("s", "c", 1)).collect()] == [62.0, -62.0, 0.1, -0.1, None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("17:30", "4,5")], "h string, l string")
    plan = df.select(leading_integer("h"), decimal_comma("l"), exact_percent(F.lit(1), F.lit(3)))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
