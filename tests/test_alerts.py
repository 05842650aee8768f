"""The interquartile-range test and the quarter-hour bins on built inputs."""

import datetime as dt

import pytest
from pyspark.sql import types as T
from feedpulse.functions.scalar import iqr_fences

SERIES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("history", T.ArrayType(T.DoubleType())),
        T.StructField("current_x", T.DoubleType()),
    ]
)


def test_fences_use_linear_interpolation(spark):
    df = spark.createDataFrame([("a", [10.0, 12.0, 14.0, 20.0], 0.0)], SERIES)
    lower, upper = iqr_fences("history")
    r = df.select(lower.alias("lo"), upper.alias("hi")).collect()[0]
    # q25 = 11.5, q75 = 15.5, IQR = 4
    assert (r.lo, r.hi) == (pytest.approx(5.5), pytest.approx(21.5))
