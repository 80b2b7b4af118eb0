"""Functions callable by name from SQL, and their DataFrame forms.

Where a function is a plain expression it is registered as a SQL temporary function
(``CREATE TEMPORARY FUNCTION ... RETURN expr``): Spark inlines the body, so it runs in the
JVM inside whole-stage code generation like any built-in. A vectorized pandas version is
provided for callers that need a Python function object; it moves Arrow batches, never
single rows.
"""

from __future__ import annotations

import sys

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATETIME_LABEL_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION dt_label(d STRING, t STRING, z STRING)
RETURNS STRING
RETURN format_string('%s %s %s', d, t, z)
"""

BOX_VOLUME_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION box_volume(w DOUBLE, h DOUBLE, d DOUBLE)
RETURNS DOUBLE
RETURN w * h * d
"""


def register_datetime_label(spark: SparkSession) -> None:
    """Register ``dt_label(date, time, tz)``: the three strings joined by spaces, with a
    null part written as ``null``."""
    spark.sql(DATETIME_LABEL_SQL)


def register_box_volume(spark: SparkSession) -> None:
    """Register ``box_volume(width, height, depth)``: their product, null if any is null."""
    spark.sql(BOX_VOLUME_SQL)


def _label_part(s: pd.Series) -> pd.Series:
    return s.astype(object).where(s.notna(), "null").astype(str)


@F.pandas_udf(T.StringType())
def datetime_label_vectorized(date: pd.Series, time: pd.Series, tz: pd.Series) -> pd.Series:
    """Vectorized ``date time tz`` label, for use where a Python function is required."""
    return _label_part(date) + " " + _label_part(time) + " " + _label_part(tz)


@F.arrow_udf(T.StringType())
def datetime_label_arrow(date: pa.Array, time: pa.Array, tz: pa.Array) -> pa.Array:
    """The same label from Arrow arrays alone: no copy into pandas, and no loop over rows."""
    return pc.binary_join_element_wise(date, time, tz, " ", null_handling="replace", null_replacement="null")


# Ship the vectorized functions with the task by value, so executors need only pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
