from datetime import date

import pytest
from pyspark.sql import functions as F

from cardflow.functions import numbers as N
from cardflow.model import Period


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0]["r"]


def test_trailing_months():
    assert Period.trailing(date(2024, 3, 31)) == Period(date(2023, 3, 1), date(2024, 2, 29))
    assert Period.trailing(date(2024, 1, 1)) == Period(date(2023, 1, 1), date(2023, 12, 31))
    p = Period.trailing(date(2024, 4, 15))
    assert (p.first_month, p.last_month) == ("2023-04", "2024-03")
    assert len(p.month_keys()) == 12
    assert p.last_months(3) == Period(date(2024, 1, 1), date(2024, 3, 31))


@pytest.mark.parametrize(
    "num,den,expected", [(23, 160, 14.38), (1, 0, None), (0, 3, 0.0), (2, 1, 200.0), (-1, 8, -12.5)]
)
def test_safe_percent(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(N.safe_percent("n", "d").alias("r")).collect()[0]["r"] == expected


def test_mean_half_up_on_money(spark):
    df = spark.createDataFrame([("30.01", 2), ("-0.05", 2)], "t string, n long").select(
        F.col("t").cast("decimal(28,2)").alias("t"), "n"
    )
    assert [r["r"] for r in df.select(N.mean_half_up("t", "n").alias("r")).collect()] == [15.01, -0.03]


@pytest.mark.parametrize("value,expected", [(12.5, 13), (-2.5, -2), (0.49, 0), (59.5, 60)])
def test_round_whole(spark, value, expected):
    assert one(spark, N.round_whole("x"), value, "x double") == expected


@pytest.mark.parametrize("value,expected", [("1.5", 1.5), ("x", 0.0), ("NaN", 0.0), (None, 0.0)])
def test_number_or_zero(spark, value, expected):
    assert one(spark, N.number_or_zero("x"), value, "x string") == expected


@pytest.mark.parametrize(
    "value,money,expected",
    [
        (999, False, "999"),
        (1000, False, "1.0K"),
        (999999, False, "1000.0K"),
        (12000000, False, "12.0M"),
        (-5000, False, "-5,000"),
        (2500000000, True, "$2.5B"),
        (1249999999, False, "1.2B"),
        (1250, False, "1.3K"),
        (87.51, True, "$88"),
    ],
)
def test_compact_number(spark, value, money, expected):
    df = spark.createDataFrame([(str(value),)], "x string").select(
        F.col("x").cast("decimal(20,2)").alias("x")
    )
    assert df.select(N.compact_number("x", money).alias("r")).collect()[0]["r"] == expected


@pytest.mark.parametrize("value,expected", [(150.0, "150.0%"), (0.0, "—"), (None, "—"), (33.35, "33.4%")])
def test_percent_label(spark, value, expected):
    assert one(spark, N.percent_label("x"), value, "x double") == expected


def test_timestamp_label(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-05 10:07:00' AS ts")
    assert df.select(N.timestamp_label("ts").alias("r")).collect()[0]["r"] == "05/01/2024 10:07"
