"""Cleaning: NA tokens, typing, deduplication and routing of every delivered line.

Every delivered line ends in exactly one place: removed as a duplicate, or kept once as a
cancellation, a rejected line (with the first reason that applies) or a clean sale. Stored
lines are grouped only where a hash says that they may have copies; other lines are grouped
in one lazy plan with map-side partial aggregation. The routed frame carries the number of copies
of each distinct line, so the route counts and their reconciliation need no second shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.config import (
    CANCELLATION_PREFIX,
    DEFAULT,
    INVOICE_PATTERN,
    FeedSettings,
)
from salesflow.functions import (
    full_match,
    is_local_datetime,
    line_total,
    month_label,
    null_if_token,
    parse_local_datetime,
    starts_with,
    strip_whitespace,
)
from salesflow.operators import reference_sql as _sql
from salesflow.operators.quality import duplicate_groups_of, flag_copies
from salesflow.schemas import DELIVERY_COLUMNS, FEED_COLUMNS, PRICE

TEXT_WITH_NA = ("invoice_no", "stock_code", "description", "invoice_date", "country")
STRIPPED = ("invoice_no", "stock_code", "description")

# Route of a distinct line and the dataset it is written to.
CLEAN, CANCELLATION, REJECTED = "clean", "cancellation", "rejected"
DATASETS = {CLEAN: "sales_clean", CANCELLATION: "cancellations", REJECTED: "rejected"}
ROUTE_ORDER = ("raw", "duplicate", CANCELLATION, REJECTED, CLEAN)

# Reject reasons in priority order; a line gets the first whose predicate is true.
RejectRule = tuple[str, Callable[[], Column]]
REJECT_RULES: tuple[RejectRule, ...] = (
    # The typed description is already stripped, so blank text is the empty string here.
    ("missing_description", lambda: F.col("description").isNull() | (F.col("description") == "")),
    ("invalid_invoice_format", lambda: ~full_match(F.col("invoice_no"), INVOICE_PATTERN)),
    ("price_zero_or_negative", lambda: F.coalesce(F.col("unit_price") <= 0, F.lit(False))),
    ("negative_quantity_not_cancellation", lambda: F.coalesce(F.col("quantity") < 0, F.lit(False))),
)


def map_na_tokens(raw: DataFrame, settings: FeedSettings = DEFAULT.feed) -> DataFrame:
    """Turn NA tokens in the text columns into NULL; everything else is unchanged."""
    return raw.withColumns({c: null_if_token(F.col(c), settings.na_tokens) for c in TEXT_WITH_NA})


def _fractional(customer: Column) -> Column:
    return customer.isNotNull() & (F.isnan(customer) | (customer != F.floor(customer)) | (F.abs(customer) >= 9.0e18))


def unreadable(settings: FeedSettings = DEFAULT.feed) -> dict[str, Column]:
    """Per feed column, whether :func:`type_feed` would refuse a line for its value."""
    price = F.col("unit_price")
    return {
        "invoice_date": ~is_local_datetime(F.col("invoice_date"), settings.date_formats),
        "customer_id": F.coalesce(_fractional(F.col("customer_id")), F.lit(False)),
        "unit_price": price.isNotNull() & price.try_cast(PRICE).isNull(),
    }


def type_feed(raw: DataFrame, settings: FeedSettings = DEFAULT.feed) -> DataFrame:
    """Typed feed: stripped codes and description, parsed local dates, exact prices and
    integer customer ids. Fails the job on an unparseable date or a fractional customer id.

    ``raw`` is the feed after :func:`map_na_tokens`. Row count and column order are kept.
    """
    cust = F.col("customer_id")
    typed = raw.withColumns({
        **{c: strip_whitespace(F.col(c)) for c in STRIPPED},
        "invoice_date": parse_local_datetime(F.col("invoice_date"), settings.date_formats,
                                             "invoice_date"),
        "unit_price": F.col("unit_price").cast(PRICE),
        "customer_id": F.when(_fractional(cust), F.raise_error(F.concat(
            F.lit("fractional customer_id: "), cust.cast("string")))).otherwise(cust.cast("bigint")),
    })
    return typed.select(*FEED_COLUMNS, *[c for c in DELIVERY_COLUMNS if c in raw.columns])


def with_derived(df: DataFrame) -> DataFrame:
    """Add has_customer, line_total (half-even to cents) and invoice_month ('yyyy-MM')."""
    return df.withColumns({
        "has_customer": F.col("customer_id").isNotNull(),
        "line_total": line_total(F.col("quantity"), F.col("unit_price")),
        "invoice_month": month_label(F.col("invoice_date")),
    })


def count_copies(typed: DataFrame, with_files: bool = False) -> DataFrame:
    """One row per distinct line (NULL equals NULL) with ``copies`` (and distinct ``files``)."""
    aggs = [F.count(F.lit(1)).alias("copies")]
    if with_files:
        aggs.append(F.count_distinct("source_file").alias("files"))
    return typed.groupBy(*FEED_COLUMNS).agg(*aggs)


def count_stored_copies(typed: DataFrame) -> DataFrame:
    """What :func:`count_copies` gives, for stored lines, which are read more than once.

    Most lines have no copy. Those are passed on without a shuffle, so the memory and the data moved depend on
    the lines that may have copies."""
    flagged = flag_copies(typed.select(*FEED_COLUMNS), FEED_COLUMNS)
    alone = flagged.where(~F.col("_repeated")).select(*FEED_COLUMNS, F.lit(1).cast("bigint").alias("copies"))
    return alone.unionByName(count_copies(flagged.where("_repeated")))


def reject_reason(rules: Sequence[RejectRule] = REJECT_RULES) -> Column:
    """The first reject reason whose predicate holds, else NULL."""
    expr = None
    for name, predicate in rules:
        expr = F.when(predicate(), name) if expr is None else expr.when(predicate(), name)
    return expr


def is_cancellation() -> Column:
    return starts_with(F.col("invoice_no"), CANCELLATION_PREFIX)


def route_lines(distinct_lines: DataFrame, rules: Sequence[RejectRule] = REJECT_RULES) -> DataFrame:
    """Tag every distinct line with its ``route`` and ``reject_reason`` and add the derived
    columns. Cancellations are split off first, so they are never rejected."""
    reason = F.when(~is_cancellation(), reject_reason(rules))
    tagged = distinct_lines.withColumn("reject_reason", reason)
    routed = tagged.withColumn(
        "route",
        F.when(is_cancellation(), CANCELLATION)
        .when(F.col("reject_reason").isNotNull(), REJECTED)
        .otherwise(CLEAN),
    )
    return with_derived(routed)


def route(typed: DataFrame, rules: Sequence[RejectRule] = REJECT_RULES) -> DataFrame:
    """Deduplicate the typed feed and route every distinct line (keeps ``copies``)."""
    return route_lines(count_copies(typed), rules)


_COPIES_AT_ONCE = 10_000


def each_copy(routed: DataFrame) -> DataFrame:
    """One row per delivered copy of every distinct line, numbered from 0 as ``copy``.

    Made in steps, so that no array grows with the copies of a hot line."""
    last, step = F.col("copies") - 1, F.lit(_COPIES_AT_ONCE).cast("bigint")
    in_steps = routed.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("bigint"), last, step)))
    return in_steps.withColumn("copy", F.explode(F.sequence("_first", F.least(last, F.col("_first") + step - 1)))).drop("_first")


SALES_COLUMNS = (*FEED_COLUMNS, "has_customer", "line_total", "invoice_month")
REJECTED_COLUMNS = (*FEED_COLUMNS, "has_customer", "reject_reason")


def clean_sales(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == CLEAN).select(*SALES_COLUMNS)


def cancellations(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == CANCELLATION).select(*SALES_COLUMNS)


def rejected(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == REJECTED).select(*REJECTED_COLUMNS)


def route_counts(raw_rows: DataFrame, routed: DataFrame) -> DataFrame:
    """Rows per route: raw, duplicate, cancellation, rejected, clean.

    ``raw_rows`` is the delivered input, counted on its own; ``routed`` carries ``copies``.
    Evaluating the result fails the job unless raw = duplicate + cancellation + rejected + clean.
    """
    raw = raw_rows.agg(F.count(F.lit(1)).alias("raw"))
    per_route = routed.agg(
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).alias("duplicate"),
        *[F.count_if(F.col("route") == r).alias(r) for r in (CANCELLATION, REJECTED, CLEAN)],
    )
    # Two one-row aggregates side by side: stack them and take the one filled value each.
    stacked = raw.unionByName(per_route, allowMissingColumns=True)
    totals = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ROUTE_ORDER])
    law = F.col("raw") == F.col("duplicate") + F.col(CANCELLATION) + F.col(REJECTED) + F.col(CLEAN)
    checked = totals.withColumn("raw", F.when(law, F.col("raw")).otherwise(F.raise_error(F.concat(
        F.lit("route counts do not reconcile: raw="), F.col("raw").cast("string")))))
    return checked.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("route"), F.col(r).alias("rows")) for r in ROUTE_ORDER
    ])))


def reconciled(raw: int, written: dict[str, int]) -> dict[str, int]:
    """Rows per route, in order, from the delivered rows and those written for each other route.

    Raises if raw = duplicate + cancellation + rejected + clean does not hold."""
    counts = {"raw": raw, **{route: written[route] for route in ROUTE_ORDER[1:]}}
    if raw != sum(written.values()):
        raise RuntimeError(f"route counts do not reconcile: {counts}")
    return counts


def reject_reason_counts(rejected_lines: DataFrame) -> DataFrame:
    """Rejected rows per reason, most frequent first, ties by reason."""
    return (rejected_lines.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("reject_reason")))


def post_clean_audit(clean: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Bad quantities or prices left in clean rows, and negative quantities among rejects."""
    clean_row = clean.agg(
        F.count_if(F.col("quantity") < 0).alias("clean_negative_quantity"),
        F.count_if(F.col("unit_price") <= 0).alias("clean_price_zero_or_negative"),
    ).select(F.inline(F.array(
        F.struct(F.lit("clean_negative_quantity").alias("metric"),
                 F.lit(None).cast("string").alias("reject_reason"),
                 F.col("clean_negative_quantity").alias("rows")),
        F.struct(F.lit("clean_price_zero_or_negative").alias("metric"),
                 F.lit(None).cast("string").alias("reject_reason"),
                 F.col("clean_price_zero_or_negative").alias("rows")),
    )))
    negatives = rejected_lines.filter(F.col("quantity") < 0)
    total = negatives.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("rejected_negative_quantity").alias("metric"),
        F.lit(None).cast("string").alias("reject_reason"), "rows")
    by_reason = negatives.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("rejected_negative_quantity").alias("metric"), "reject_reason", "rows")
    return clean_row.unionByName(total).unionByName(by_reason)


def duplicate_groups(typed: DataFrame) -> DataFrame:
    """Lines delivered more than once after typing, with copies and distinct export files.

    Candidates are found by hashing (see ``quality.duplicate_groups_of``), so only lines
    that may have copies are shuffled whole."""
    groups = duplicate_groups_of(typed, FEED_COLUMNS, distinct_of=("source_file",))
    return groups.select(*FEED_COLUMNS, F.col("_n").alias("copies"),
                         F.col("_distinct_source_file").alias("files"))


def recleaned_route_counts(clean: DataFrame, rules: Sequence[RejectRule] = REJECT_RULES) -> DataFrame:
    """Route counts of cleaning the clean sales again; correct cleaning gives raw = clean."""
    lines = clean.select(*FEED_COLUMNS)
    return route_counts(lines, route(lines, rules))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used by the tests.

READ_RAW_FEED_SQL = f"WITH {_sql.RAW_CTE} SELECT * FROM raw"

TYPED_FEED_SQL = f"WITH {_sql.RAW_CTE}, {_sql.TYPED_CTE} SELECT * FROM typed"

DUPLICATE_GROUPS_SQL = f"""WITH {_sql.RAW_CTE}, {_sql.TYPED_CTE}
SELECT {_sql.LINES}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM typed GROUP BY ALL HAVING count(*) > 1"""

ROUTE_COUNTS_SQL = f"""{_sql.FEED_CTES}
SELECT 'raw' AS route, (SELECT count(*) FROM retail_lines) AS rows
UNION ALL SELECT 'duplicate', CAST(sum(copies) - count(*) AS BIGINT) FROM routed
UNION ALL SELECT 'cancellation', count_if(route = 'cancellation') FROM routed
UNION ALL SELECT 'rejected', count_if(route = 'rejected') FROM routed
UNION ALL SELECT 'clean', count_if(route = 'clean') FROM routed"""

CLEAN_SALES_ROWS_SQL = f"{_sql.WITH_CLEAN} SELECT * FROM clean"

CANCELLATION_LINES_SQL = f"{_sql.WITH_CLEAN} SELECT * FROM cancels"

REJECTED_LINES_SQL = f"""{_sql.FEED_CTES}
SELECT {_sql.LINES}, has_customer, reject_reason FROM routed WHERE route = 'rejected'"""

REJECT_REASON_COUNTS_SQL = f"""{_sql.FEED_CTES}
SELECT reject_reason, count(*) AS rows FROM routed WHERE route = 'rejected'
GROUP BY reject_reason ORDER BY rows DESC, reject_reason"""

POST_CLEAN_AUDIT_SQL = f"""{_sql.FEED_CTES}
SELECT 'clean_negative_quantity' AS metric, CAST(NULL AS VARCHAR) AS reject_reason,
       count_if(quantity < 0) AS rows FROM routed WHERE route = 'clean'
UNION ALL SELECT 'clean_price_zero_or_negative', NULL, count_if(unit_price <= 0) FROM routed WHERE route = 'clean'
UNION ALL SELECT 'rejected_negative_quantity', NULL, count_if(quantity < 0) FROM routed WHERE route = 'rejected'
UNION ALL SELECT 'rejected_negative_quantity', reject_reason, count(*) FROM routed
  WHERE route = 'rejected' AND quantity < 0 GROUP BY reject_reason"""

RECLEAN_IDEMPOTENCE_SQL = f"""{_sql.WITH_CLEAN},
again AS (SELECT {_sql.LINES}, count(*) AS copies FROM clean GROUP BY ALL),
tagged AS (
  SELECT copies,
    CASE WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation'
         WHEN description IS NULL OR description = ''
           OR NOT coalesce(regexp_full_match(invoice_no, '[0-9]{{8}}'), false)
           OR coalesce(unit_price <= 0, false) OR coalesce(quantity < 0, false) THEN 'rejected'
         ELSE 'clean' END AS route
  FROM again)
SELECT 'raw' AS route, (SELECT count(*) FROM clean) AS rows
UNION ALL SELECT 'duplicate', CAST(coalesce(sum(copies), 0) - count(*) AS BIGINT) FROM tagged
UNION ALL SELECT 'cancellation', count_if(route = 'cancellation') FROM tagged
UNION ALL SELECT 'rejected', count_if(route = 'rejected') FROM tagged
UNION ALL SELECT 'clean', count_if(route = 'clean') FROM tagged"""
