"""The warehouse in the session's catalog, for people and tools that only know SQL.

Tables point to a written version of their data. Publishing again writes new versions and moves the
tables to them, so whoever is reading finishes on the old ones. The reports are views, which give what
the tables hold when they are read. With a lasting catalog, such as a Hive metastore, later sessions
find all of them by name; Spark's in-memory catalog forgets them with the session.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.plans.stages import REPORTS, report_sql_files
from salesflow.sources.snapshots import SnapshotStore

DATABASE = "sales_warehouse"
PUBLISHED = T.StructType([T.StructField("name", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("rows", T.LongType())])


def report_queries() -> dict[str, str]:
    """The SQL of each report by its name."""
    out = {}
    for path in report_sql_files():
        with open(path, encoding="utf-8") as handle:
            out[re.sub(r"^[0-9]+_|\.sql$", "", os.path.basename(path))] = handle.read()
    return {name: out[name] for name in REPORTS}


def publish(spark: SparkSession, tables: dict[str, DataFrame], store: SnapshotStore, version: str, key: str,
            database: str = DATABASE) -> DataFrame:
    """Publish ``tables`` and a view per report in one database; returns the rows read back by name."""
    paths = {name: store.write(name, df, version) for name, df in tables.items()}
    store.commit(version, "publish", key, paths)
    # A session of its own: the reports name their tables without the database, and temporary views of the
    # caller that happen to have the same names must not stand in for them.
    session = spark.newSession()
    session.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/database'")
    session.catalog.setCurrentDatabase(database)
    for name, path in paths.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tables[name].schema.fields)
        session.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
        session.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    for name, query in report_queries().items():
        session.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    kinds = dict.fromkeys(tables, "table") | dict.fromkeys(REPORTS, "view")
    counts = [spark.table(f"{database}.{name}").agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows") for name, kind in kinds.items()]
    stacked = counts[0]
    for count in counts[1:]:
        stacked = stacked.union(count)
    return spark.createDataFrame(stacked.collect(), PUBLISHED)
