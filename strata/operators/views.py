"""Spark SQL over named views of the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEVICES_VIEW = "vw_devices"
SUBSCRIPTIONS_VIEW = "vw_subscription"


def count_rows_sql(view: str, column: str, count: str) -> str:
    """SQL that counts the rows of ``view`` for every value of ``column``, largest count first."""
    return f"SELECT count(*) AS `{count}`, `{column}` FROM `{view}` GROUP BY ALL ORDER BY `{count}` DESC, `{column}`"


def query_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each frame as a session view under its name and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
