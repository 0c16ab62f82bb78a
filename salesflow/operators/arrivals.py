"""Delivery timeliness: of the export files, and what late lines do to the months they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.config import DEFAULT
from salesflow.operators import clean
from salesflow.operators import reference_sql as _sql
from salesflow.schemas import FEED_COLUMNS


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


_HOUR_MICROS = 3600 * 1_000_000


def lag_micros(ingest_ts: Column, invoice_date: Column) -> Column:
    """Microseconds from a local invoice date, read as a UTC wall-clock time, to the
    moment (UTC) the line landed. Independent of the session time zone."""
    return F.unix_micros(ingest_ts) - F.timestamp_diff("MICROSECOND", _epoch(), invoice_date)


def _floor_div(a: Column, b: int) -> Column:
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def late_arrivals_by_file(typed: DataFrame, late_after_hours: int = DEFAULT.late_after_hours) -> DataFrame:
    """Per export file: landing time, lines, dated lines, lines later than the threshold
    after their invoice date, and the largest lag in whole hours (rounded down)."""
    lagged = typed.select("source_file", "ingest_ts", "invoice_date",
                          lag_micros(F.col("ingest_ts"), F.col("invoice_date")).alias("lag"))
    per_file = lagged.groupBy("source_file").agg(
        F.min("ingest_ts").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count("invoice_date").alias("dated_rows"),
        F.count_if(F.col("lag") > late_after_hours * _HOUR_MICROS).alias("late_rows"),
        F.max("lag").alias("max_lag"),
    )
    return per_file.select(
        "source_file", "landed_at", F.col("rows").cast("bigint"), F.col("dated_rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        _floor_div(F.col("max_lag"), _HOUR_MICROS).cast("bigint").alias("max_lag_hours"))


def month_restatements(typed: DataFrame) -> DataFrame:
    """How each month's net revenue moved with every date on which lines of it landed.

    A line counts on the UTC date its first copy landed, so delivering it again changes nothing. Lines are
    summed per month and date first; what is put in order has one row for each of these."""
    firsts = clean.route_lines(typed.groupBy(*FEED_COLUMNS).agg(F.min("ingest_ts").alias("landed"))).where(F.col("route") != clean.REJECTED)
    date = F.date_from_unix_date(_floor_div(F.unix_seconds("landed"), 86_400).cast("int"))

    def total(route: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("route") == route, F.col("line_total"))), F.lit(0)).cast("decimal(28,2)")
    daily = firsts.groupBy("invoice_month", date.alias("landed_on")).agg(
        F.count("*").alias("new_rows"), total(clean.CLEAN).alias("new_gross"), total(clean.CANCELLATION).alias("new_cancellations"))
    net, month = F.col("new_gross") + F.col("new_cancellations"), Window.partitionBy("invoice_month")
    return daily.select("*", F.sum(net).over(month.orderBy("landed_on")).cast("decimal(28,2)").alias("net_so_far"),
                        F.sum(net).over(month).cast("double").alias("final")).select(
        *daily.columns, "net_so_far", F.when(F.col("final") != 0, F.col("net_so_far").cast("double") / F.col("final")).alias("share_of_final"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
MONTH_RESTATEMENTS_SQL = f"""{_sql.WITH_CLEAN},
landed AS (SELECT {_sql.LINES}, min(ingest_ts) AS t FROM typed GROUP BY ALL),
kept AS (SELECT *, line_total AS gross, 0 AS back FROM clean UNION ALL SELECT *, 0, line_total FROM cancels),
d AS (SELECT k.invoice_month, CAST(l.t AT TIME ZONE 'UTC' AS DATE) AS landed_on, count(*) AS new_rows,
             CAST(coalesce(sum(k.gross), 0) AS DECIMAL(28,2)) AS new_gross, CAST(coalesce(sum(k.back), 0) AS DECIMAL(28,2)) AS new_cancellations
      FROM kept k JOIN landed l ON {' AND '.join(f'k.{c} IS NOT DISTINCT FROM l.{c}' for c in FEED_COLUMNS)} GROUP BY ALL),
n AS (SELECT *, CAST(sum(new_gross + new_cancellations) OVER (PARTITION BY invoice_month ORDER BY landed_on) AS DECIMAL(28,2)) AS net_so_far,
             CAST(sum(new_gross + new_cancellations) OVER (PARTITION BY invoice_month) AS DOUBLE) AS final FROM d)
SELECT invoice_month, landed_on, new_rows, new_gross, new_cancellations, net_so_far,
       CASE WHEN final <> 0 THEN CAST(net_so_far AS DOUBLE) / final END AS share_of_final FROM n"""

LATE_ARRIVALS_BY_FILE_SQL = f"""WITH {_sql.RAW_CTE}, {_sql.TYPED_CTE},
lagged AS (
  SELECT source_file, ingest_ts, invoice_date,
         epoch_us(ingest_ts) - epoch_us(invoice_date) AS lag FROM typed)
SELECT source_file, min(ingest_ts) AS landed_at, count(*) AS rows, count(invoice_date) AS dated_rows,
       count_if(lag > CAST(48 AS BIGINT) * 3600 * 1000000) AS late_rows,
       CAST(floor(max(lag) / 3600000000) AS BIGINT) AS max_lag_hours
FROM lagged GROUP BY source_file"""
