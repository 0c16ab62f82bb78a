"""Profiling of the raw feed before any trimming or deduplication.

Each profile is one aggregation over the feed (two for duplicates), reshaped into rows with
``inline`` so no result passes through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import percent, starts_with
from salesflow.operators import reference_sql as _sql
from salesflow.operators.quality import surplus_copies
from salesflow.schemas import FEED_COLUMNS

NUMERIC = ("quantity", "unit_price")
CARDINALITY = ("customer_id", "stock_code", "country")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def profile_shape(raw: DataFrame) -> DataFrame:
    """Row count and the Spark type of each feed column, one row per column."""
    fields = [f for f in raw.schema.fields if f.name in FEED_COLUMNS]
    counted = raw.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(_rows(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("rows").cast("bigint").alias("rows"))
        for i, f in enumerate(fields)]))


def profile_nulls(raw: DataFrame) -> DataFrame:
    """NULL count and share (percent, 2 places) per feed column."""
    counted = raw.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in FEED_COLUMNS])
    return counted.select(_rows(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"),
                 percent(F.col(c), F.col("_rows")).alias("null_percent"))
        for c in FEED_COLUMNS]))


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Surplus identical rows on the eight feed columns as read (first copy not counted)."""
    rows = raw.agg(F.count(F.lit(1)).alias("rows"))
    dups = surplus_copies(raw, FEED_COLUMNS).select(F.col("_dups").alias("dups"))
    totals = rows.unionByName(dups, allowMissingColumns=True).agg(
        F.max("rows").alias("rows"), F.coalesce(F.max("dups"), F.lit(0)).alias("dups"))
    return totals.select(F.col("dups").cast("bigint").alias("duplicate_rows"),
                         percent(F.col("dups"), F.col("rows")).alias("duplicate_percent"))


# Decimals with which each numeric column is summed for its mean: quantities are whole numbers,
# prices are taken as written, down to the eighteenth decimal.
_MEAN_SCALE = {"quantity": 0, "unit_price": 18}


def _exact_mean(c: str) -> Column:
    # Summed as an exact decimal, so the mean does not depend on the order in which
    # partial sums from different partitions are merged.
    total = F.sum(F.col(c).cast(f"decimal(38,{_MEAN_SCALE[c]})")).cast("double")
    return total / F.count(c)


def profile_numeric(raw: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of quantity and unit price over non-NULL values."""
    aggs = []
    for c in NUMERIC:
        aggs += [F.min(c).cast("double").alias(f"{c}_min"), F.max(c).cast("double").alias(f"{c}_max"),
                 _exact_mean(c).alias(f"{c}_mean")]
    return raw.agg(*aggs).select(_rows(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_min").alias("min"),
                 F.col(f"{c}_max").alias("max"), F.col(f"{c}_mean").alias("mean"))
        for c in NUMERIC]))


ANOMALIES = ("negative_quantity", "price_zero_or_negative", "cancellation_rows")


def profile_anomalies(raw: DataFrame) -> DataFrame:
    """Rows with negative quantity, non-positive price, and invoice numbers that start
    with an upper-case C as read."""
    counted = raw.agg(
        F.count_if(F.col("quantity") < 0).alias(ANOMALIES[0]),
        F.count_if(F.col("unit_price") <= 0).alias(ANOMALIES[1]),
        F.count_if(starts_with(F.col("invoice_no"), "C")).alias(ANOMALIES[2]),
    )
    return counted.select(_rows(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("rows")) for m in ANOMALIES]))


def profile_date_range(typed: DataFrame) -> DataFrame:
    """Earliest and latest parsed invoice date."""
    return typed.agg(F.min("invoice_date").alias("earliest"), F.max("invoice_date").alias("latest"))


def profile_cardinality(raw: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values of customer, stock code and country as read."""
    counted = raw.agg(*[F.count_distinct(c).alias(c) for c in CARDINALITY])
    return counted.select(_rows(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_values"))
        for c in CARDINALITY]))


def approx_profile_cardinality(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimates of the distinct values of customer, stock code and
    country as read.

    Each column keeps one fixed-size sketch (2^lg_config_k buckets) per partition, merged
    across partitions, whatever the feed size. With 2^16 buckets the relative standard error
    is about 0.4%, and small counts are exact. Numbers are sketched by their text form, in
    which equal values are equal."""
    def sketched(c: str) -> Column:
        value = F.col(c)
        if c == "customer_id":
            value = F.when(value == 0, F.lit("0")).otherwise(value.cast("string"))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k))

    counted = raw.agg(*[sketched(c).alias(c) for c in CARDINALITY])
    return counted.select(_rows(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct"))
        for c in CARDINALITY]))


def _metric(metric: str, column: str | None, value: Column) -> Column:
    return F.struct(F.lit(metric).alias("metric"), F.lit(column).cast("string").alias("column_name"),
                    value.cast("double").alias("value"))


def profile_raw_feed(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """All profiles in one (metric, column_name, value) table.

    ``raw`` is the feed after NA mapping; ``typed`` the typed feed (for the date range).
    Everything except duplicates and the date range comes from a single aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FEED_COLUMNS]
    for c in NUMERIC:
        aggs += [F.min(c).cast("double").alias(f"min_{c}"), F.max(c).cast("double").alias(f"max_{c}"),
                 _exact_mean(c).alias(f"mean_{c}")]
    aggs += [F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
             F.count_if(F.col("unit_price") <= 0).alias("price_zero_or_negative"),
             F.count_if(starts_with(F.col("invoice_no"), "C")).alias("cancellation_rows")]
    aggs += [F.count_distinct(c).alias(f"distinct_{c}") for c in CARDINALITY]
    single = raw.agg(*aggs)
    structs = [_metric("rows", None, F.col("rows")),
               _metric("columns", None, F.lit(len(FEED_COLUMNS)))]
    for c in FEED_COLUMNS:
        structs += [_metric("null_count", c, F.col(f"null_{c}")),
                    _metric("null_percent", c, percent(F.col(f"null_{c}"), F.col("rows")))]
    for c in NUMERIC:
        structs += [_metric(m, c, F.col(f"{m}_{c}")) for m in ("min", "max", "mean")]
    structs += [_metric(m, None, F.col(m)) for m in ANOMALIES]
    structs += [_metric("distinct", c, F.col(f"distinct_{c}")) for c in CARDINALITY]
    main = single.select(_rows(*structs))
    dups = profile_duplicates(raw).select(_rows(
        _metric("duplicate_rows", None, F.col("duplicate_rows")),
        _metric("duplicate_percent", None, F.col("duplicate_percent"))))
    dates = profile_date_range(typed).select(_rows(
        _metric("earliest", "invoice_date", F.timestamp_diff("SECOND", _epoch(), F.col("earliest"))),
        _metric("latest", "invoice_date", F.timestamp_diff("SECOND", _epoch(), F.col("latest")))))
    return main.unionByName(dups).unionByName(dates)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used by the tests.

_FEED = ("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
         "customer_id", "country")

PROFILE_SHAPE_SQL = f"""WITH {_sql.RAW_CTE}
SELECT * FROM (VALUES (1, 'invoice_no', 'string'), (2, 'stock_code', 'string'),
  (3, 'description', 'string'), (4, 'quantity', 'bigint'), (5, 'invoice_date', 'string'),
  (6, 'unit_price', 'double'), (7, 'customer_id', 'double'), (8, 'country', 'string'))
  AS c(position, column_name, data_type),
  (SELECT count(*) AS rows FROM raw) AS n"""

PROFILE_NULLS_SQL = f"""WITH {_sql.RAW_CTE}, n AS (SELECT count(*) AS rows, {", ".join(
    f"count_if({c} IS NULL) AS {c}" for c in _FEED)} FROM raw)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS null_count, {_sql.pct(c, 'rows')} AS null_percent FROM n"
    for c in _FEED)

PROFILE_DUPLICATES_SQL = f"""WITH {_sql.RAW_CTE},
g AS (SELECT count(*) AS n FROM raw GROUP BY {", ".join(_FEED)}),
t AS (SELECT coalesce(sum(n), 0) AS rows, coalesce(sum(n - 1), 0) AS dups FROM g)
SELECT CAST(dups AS BIGINT) AS duplicate_rows, {_sql.pct('dups', 'rows')} AS duplicate_percent FROM t"""

PROFILE_NUMERIC_SQL = f"""WITH {_sql.RAW_CTE}
SELECT 'quantity' AS column_name, CAST(min(quantity) AS DOUBLE) AS min, CAST(max(quantity) AS DOUBLE) AS max,
  CAST(sum(CAST(quantity AS DECIMAL(38,0))) AS DOUBLE) / count(quantity) AS mean FROM raw
UNION ALL
SELECT 'unit_price', min(unit_price), max(unit_price),
  CAST(sum(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(unit_price) FROM raw"""

PROFILE_ANOMALIES_SQL = f"""WITH {_sql.RAW_CTE}
SELECT 'negative_quantity' AS metric, count_if(quantity < 0) AS rows FROM raw
UNION ALL SELECT 'price_zero_or_negative', count_if(unit_price <= 0) FROM raw
UNION ALL SELECT 'cancellation_rows', count_if(starts_with(invoice_no, 'C')) FROM raw"""

PROFILE_DATE_RANGE_SQL = f"""WITH {_sql.RAW_CTE}, {_sql.TYPED_CTE}
SELECT min(invoice_date) AS earliest, max(invoice_date) AS latest FROM typed"""

PROFILE_CARDINALITY_SQL = f"""WITH {_sql.RAW_CTE}
SELECT 'customer_id' AS column_name, count(DISTINCT customer_id) AS distinct_values FROM raw
UNION ALL SELECT 'stock_code', count(DISTINCT stock_code) FROM raw
UNION ALL SELECT 'country', count(DISTINCT country) FROM raw"""

PROFILE_RAW_FEED_SQL = f"""WITH {_sql.RAW_CTE}, {_sql.TYPED_CTE},
n AS (SELECT count(*) AS rows FROM raw),
nulls AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS k FROM raw" for c in _FEED) + """
),
g AS (SELECT count(*) AS c FROM raw GROUP BY """ + ", ".join(_FEED) + """),
d AS (SELECT coalesce(sum(c - 1), 0) AS dups FROM g)
SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(rows AS DOUBLE) AS value FROM n
UNION ALL SELECT 'columns', NULL, 8.0
UNION ALL SELECT 'null_count', column_name, CAST(k AS DOUBLE) FROM nulls
UNION ALL SELECT 'null_percent', column_name, """ + _sql.pct("k", "rows") + """ FROM nulls, n
UNION ALL SELECT 'min', 'quantity', CAST(min(quantity) AS DOUBLE) FROM raw
UNION ALL SELECT 'max', 'quantity', CAST(max(quantity) AS DOUBLE) FROM raw
UNION ALL SELECT 'mean', 'quantity', CAST(sum(CAST(quantity AS DECIMAL(38,0))) AS DOUBLE) / count(quantity) FROM raw
UNION ALL SELECT 'min', 'unit_price', min(unit_price) FROM raw
UNION ALL SELECT 'max', 'unit_price', max(unit_price) FROM raw
UNION ALL SELECT 'mean', 'unit_price', CAST(sum(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(unit_price) FROM raw
UNION ALL SELECT 'negative_quantity', NULL, CAST(count_if(quantity < 0) AS DOUBLE) FROM raw
UNION ALL SELECT 'price_zero_or_negative', NULL, CAST(count_if(unit_price <= 0) AS DOUBLE) FROM raw
UNION ALL SELECT 'cancellation_rows', NULL, CAST(count_if(starts_with(invoice_no, 'C')) AS DOUBLE) FROM raw
UNION ALL SELECT 'distinct', 'customer_id', CAST(count(DISTINCT customer_id) AS DOUBLE) FROM raw
UNION ALL SELECT 'distinct', 'stock_code', CAST(count(DISTINCT stock_code) AS DOUBLE) FROM raw
UNION ALL SELECT 'distinct', 'country', CAST(count(DISTINCT country) AS DOUBLE) FROM raw
UNION ALL SELECT 'duplicate_rows', NULL, CAST(dups AS DOUBLE) FROM d
UNION ALL SELECT 'duplicate_percent', NULL, """ + _sql.pct("dups", "rows") + """ FROM d, n
UNION ALL SELECT 'earliest', 'invoice_date', CAST(epoch(min(invoice_date)) AS DOUBLE) FROM typed
UNION ALL SELECT 'latest', 'invoice_date', CAST(epoch(max(invoice_date)) AS DOUBLE) FROM typed"""
