"""SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword argument as a session view under its name.

    The statement is resolved at once, so the views are needed only for that moment.  Afterwards the
    session's own views are as they were.
    """
    own = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    replaced = {name: spark.table(name) for name in tables if name.lower() in own}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(text)
    finally:
        for name in tables:
            if name in replaced:
                replaced[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
