"""Data-quality rules, the rule report, the gate and the per-file report.

A rule is a named row predicate (True = the row fails) with a dimension and a severity.
The report evaluates every rule in a single aggregation over the input, so twelve rules
cost one scan, not twelve. Rules are independent: one row may fail several.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.config import DEFAULT, INVOICE_PATTERN, PRODUCT_CODE_PATTERN, QualitySettings
from salesflow.functions import full_match, line_total, percent, strip_whitespace
from salesflow.operators import reference_sql as _sql
from salesflow.schemas import FEED_COLUMNS
from salesflow.session import SMALL_TASKS, defaults
from salesflow.sources.tables import written_once

ERROR, WARNING = "error", "warning"
PASS, FAIL, WARN = "PASS", "FAIL", "WARN"


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``failing`` builds the predicate; None marks the duplicate rule,
    which is not a row predicate (n equal rows give n − 1 failures)."""

    name: str
    dimension: str
    severity: str
    failing: Callable[[], Column] | None


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def default_rules(settings: QualitySettings = DEFAULT.quality) -> tuple[Rule, ...]:
    """The twelve rules, in report order."""
    required = ("invoice_no", "stock_code", "quantity", "unit_price", "invoice_date")
    tolerance = F.lit(settings.line_total_tolerance).cast("decimal(4,2)")

    def any_null() -> Column:
        cond = F.lit(False)
        for c in required:
            cond = cond | F.col(c).isNull()
        return cond

    return (
        Rule("required_columns_not_null", "Completeness", ERROR, any_null),
        Rule("quantity_positive", "Validity", ERROR,
             lambda: F.coalesce(F.col("quantity") <= 0, F.lit(False))),
        Rule("unit_price_positive", "Validity", ERROR,
             lambda: F.coalesce(F.col("unit_price") <= 0, F.lit(False))),
        Rule("invoice_no_eight_digits", "Validity", ERROR,
             lambda: ~full_match(F.col("invoice_no"), INVOICE_PATTERN)),
        Rule("no_duplicate_rows", "Uniqueness", ERROR, None),
        Rule("line_total_consistent", "Consistency", ERROR,
             lambda: F.coalesce(
                 F.abs(F.col("line_total") - line_total(F.col("quantity"), F.col("unit_price")))
                 > tolerance, F.lit(False))),
        Rule("invoice_date_in_range", "Plausibility", ERROR,
             lambda: F.coalesce(~F.col("invoice_date").between(_ts(settings.date_min),
                                                               _ts(settings.date_max)),
                                F.lit(False))),
        Rule("country_not_empty", "Completeness", ERROR,
             lambda: F.col("country").isNull() | (strip_whitespace(F.col("country")) == "")),
        Rule(f"quantity_at_most_{settings.max_quantity}", "Plausibility", WARNING,
             lambda: F.coalesce(F.col("quantity") > settings.max_quantity, F.lit(False))),
        Rule(f"unit_price_at_most_{settings.max_unit_price}", "Plausibility", WARNING,
             lambda: F.coalesce(F.col("unit_price") > settings.max_unit_price, F.lit(False))),
        Rule("stock_code_looks_like_product", "Validity", WARNING,
             lambda: ~full_match(F.col("stock_code"), PRODUCT_CODE_PATTERN)),
        Rule("customer_id_present", "Completeness", WARNING, lambda: F.col("customer_id").isNull()),
    )


def rule_by_name(name: str, rules: Sequence[Rule] | None = None) -> Rule:
    for rule in rules or default_rules():
        if rule.name == name:
            return rule
    raise KeyError(name)


def failing_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows of ``df`` that fail ``rule``. For the duplicate rule: n − 1 copies of each group
    of n rows equal on all columns."""
    if rule.failing is not None:
        return df.filter(rule.failing())
    cols = df.columns
    groups = duplicate_groups_of(df, cols)
    # Emit the n − 1 surplus copies of each group in chunks, so no single array grows with
    # the size of a hot group: first one row per chunk, then the rows of each chunk.
    surplus = F.col("_n") - 1
    chunked = groups.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.call_function("div", surplus - 1, F.lit(_CHUNK)))))
    in_chunk = F.least(F.lit(_CHUNK), surplus - F.col("_chunk") * _CHUNK)
    return chunked.withColumn("_k", F.explode(F.sequence(F.lit(1), in_chunk))).select(*cols)


_CHUNK = 10000


def _status(severity: Column, failed: Column) -> Column:
    return (F.when(failed == 0, PASS).when(severity == ERROR, FAIL).otherwise(WARN))


def _rule_structs(rules: Sequence[Rule], checked: Column, failed_cols: dict[str, Column]):
    return [
        F.struct(
            F.lit(r.name).alias("rule_name"),
            F.lit(r.dimension).alias("dimension"),
            F.lit(r.severity).alias("severity"),
            checked.cast("bigint").alias("rows_checked"),
            failed_cols[r.name].cast("bigint").alias("rows_failed"),
        )
        for r in rules
    ]


def _finish(report: DataFrame) -> DataFrame:
    return report.select(
        "*",
        percent(F.col("rows_checked") - F.col("rows_failed"), F.col("rows_checked")).alias("pass_rate"),
        _status(F.col("severity"), F.col("rows_failed")).alias("status"),
    )


_SLOTS = 1 << 25


def flag_copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``_repeated``: true for every row that another one equals on ``cols`` (NULL equal to NULL), and by
    chance for a few others.

    Only a 64-bit hash of each row is shuffled. Hashes that occur more than once are marked in a bitmap of
    fixed size, which every task gets."""
    spark = df.sparkSession
    slot = F.col("_hash").bitwiseAND(F.lit(_SLOTS - 1))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    repeated = df.select(F.xxhash64(*cols).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    with defaults(spark, SMALL_TASKS):
        marks = written_once(marks)
    hashed = df.withColumn("_hash", F.xxhash64(*cols)).withColumn("_word", word)
    marked = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return hashed.join(F.broadcast(marks), "_word", "left").withColumn("_repeated", marked).drop("_hash", "_word", "_bits")


def duplicate_groups_of(df: DataFrame, cols: Sequence[str], by: str | None = None,
                        distinct_of: Sequence[str] = ()) -> DataFrame:
    """Groups of rows equal on ``cols`` (NULL equal to NULL) that occur more than once, with
    their size ``_n`` (and ``by`` when given), exact.

    Most rows have no copy, so whole rows are grouped only where :func:`flag_copies` finds that they may have
    one. Each column of ``distinct_of`` adds its number of distinct values within the group."""
    keys = [by] if by else []
    rows = flag_copies(df.select(*keys, *cols, *distinct_of), [*keys, *cols]).where("_repeated")
    return rows.groupBy(*keys, *cols).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_distinct(c).alias(f"_distinct_{c}") for c in distinct_of]
    ).filter("_n > 1")


def surplus_copies(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Exact number of surplus copies (n − 1 for every group of n equal rows) as ``_dups``:
    one row, or one row per value of ``by`` that has copies."""
    keys = [by] if by else []
    return duplicate_groups_of(df, cols, by).groupBy(*keys).agg(F.sum(F.col("_n") - 1).alias("_dups"))


def _rule_sums(rules: Sequence[Rule]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_checked")]
    for i, r in enumerate(rules):
        if r.failing is not None:
            aggs.append(F.count_if(r.failing()).alias(f"_r{i}"))
    return aggs


def _failed_columns(rules: Sequence[Rule]) -> dict[str, Column]:
    return {r.name: (F.coalesce(F.col("_dups"), F.lit(0)) if r.failing is None else F.col(f"_r{i}"))
            for i, r in enumerate(rules)}


def quality_report(df: DataFrame, rules: Sequence[Rule] | None = None,
                   key_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per rule, in rule order: rows_checked, rows_failed, pass_rate, status.

    Every row rule is counted in one aggregation pass with no shuffle of rows; the
    duplicate rule counts surplus copies on ``key_columns`` (all columns by default) with
    :func:`surplus_copies`.
    """
    rules = tuple(rules or default_rules())
    cols = list(key_columns or df.columns)
    row_counts = df.agg(*_rule_sums(rules))
    dups = surplus_copies(df, cols).select("_dups")
    # Two one-row aggregates side by side: stack them and keep the filled value of each.
    stacked = row_counts.unionByName(dups, allowMissingColumns=True)
    names = [c for c in row_counts.columns] + ["_dups"]
    totals = stacked.agg(*[F.max(c).alias(c) for c in names])
    report = totals.select(F.posexplode(F.array(*_rule_structs(rules, F.col("_checked"),
                                                               _failed_columns(rules)))))
    ordered = report.select("pos", "col.*")
    return _finish(ordered).orderBy("pos").drop("pos")


def quality_report_by(df: DataFrame, by: str, rules: Sequence[Rule] | None = None,
                      key_columns: Sequence[str] | None = None) -> DataFrame:
    """The rule report per value of ``by`` (such as the export file): one row per
    (value, rule) for every value and every rule, with rows_checked, rows_failed, status.
    The duplicate rule counts surplus copies within the same ``by`` value."""
    rules = tuple(rules or default_rules())
    cols = [c for c in (key_columns or df.columns) if c != by]
    per_value = df.groupBy(by).agg(*_rule_sums(rules))
    dups = surplus_copies(df, cols, by)
    joined = per_value.join(dups, per_value[by].eqNullSafe(dups[by]), "left").select(
        per_value["*"], dups["_dups"])
    exploded = joined.select(by, F.inline(F.array(*_rule_structs(rules, F.col("_checked"),
                                                                 _failed_columns(rules)))))
    return exploded.select(
        by, "rule_name", "rows_checked", "rows_failed",
        _status(F.col("severity"), F.col("rows_failed")).alias("status"))


def report_per_delivery(deliveries: DataFrame, clean: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The full rule report of each delivery: all rules for every row of ``deliveries``, also for one
    without clean rows. ``clean`` holds the clean rows with the ``source_file`` they came in."""
    rules = tuple(rules or default_rules())
    expected = deliveries.select("*", F.inline(F.array(*[F.struct(
        F.lit(r.name).alias("rule_name"), F.lit(r.dimension).alias("dimension"), F.lit(r.severity).alias("severity"))
        for r in rules])))
    counted = quality_report_by(clean, "source_file", rules, key_columns=SALES_KEY).drop("status")
    return _finish(expected.join(counted, ["source_file", "rule_name"], "left").na.fill(0, ["rows_checked", "rows_failed"]))


def gate_summary(report: DataFrame) -> DataFrame:
    """passed / warned / failed rule counts and the gate verdict of a quality report."""
    return report.agg(
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == WARN).alias("warned"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
    ).withColumn("gate", F.when(F.col("failed") > 0, FAIL).otherwise(PASS))


def quality_by_month(rows: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rule failures per invoice month of typed lines with derived columns, with the pass
    rate, to see whether the delivered data gets cleaner over time. Duplicates count within
    the month; lines without a date form the NULL month."""
    report = quality_report_by(rows, "invoice_month", rules, key_columns=SALES_KEY)
    return report.select(
        F.col("invoice_month").alias("month"), "rule_name", "rows_checked", "rows_failed",
        percent(F.col("rows_checked") - F.col("rows_failed"), F.col("rows_checked")).alias("pass_rate"),
        "status")


class QualityGateError(RuntimeError):
    """Raised when an error rule fails; carries the saved report rows."""

    def __init__(self, report_rows: list):
        self.report_rows = report_rows
        failed = [r["rule_name"] for r in report_rows if r["status"] == FAIL]
        super().__init__(f"quality gate failed: {', '.join(failed)}")


# Columns that define equal rows for the duplicate rule on sales lines.
SALES_KEY = (*FEED_COLUMNS, "has_customer", "line_total", "invoice_month")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used by the tests.

# Rule name, dimension, severity and the SQL predicate of a failing row (the duplicate
# rule has none: it counts surplus copies).
RULES_SQL = (
    ("required_columns_not_null", "Completeness", "error",
     "(invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL OR unit_price IS NULL "
     "OR invoice_date IS NULL)"),
    ("quantity_positive", "Validity", "error", "coalesce(quantity <= 0, false)"),
    ("unit_price_positive", "Validity", "error", "coalesce(unit_price <= 0, false)"),
    ("invoice_no_eight_digits", "Validity", "error",
     "NOT coalesce(regexp_full_match(invoice_no, '[0-9]{8}'), false)"),
    ("no_duplicate_rows", "Uniqueness", "error", None),
    ("line_total_consistent", "Consistency", "error",
     "coalesce(abs(line_total - CAST(round_even(quantity * unit_price, 2) AS DECIMAL(18,2))) > 0.01, false)"),
    ("invoice_date_in_range", "Plausibility", "error",
     "coalesce(invoice_date < TIMESTAMP '2023-01-01 00:00:00' OR invoice_date > TIMESTAMP '2024-12-31 23:59:59', false)"),
    ("country_not_empty", "Completeness", "error", f"(country IS NULL OR {_sql.strip('country')} = '')"),
    ("quantity_at_most_10000", "Plausibility", "warning", "coalesce(quantity > 10000, false)"),
    ("unit_price_at_most_1000", "Plausibility", "warning", "coalesce(unit_price > 1000, false)"),
    ("stock_code_looks_like_product", "Validity", "warning",
     "NOT coalesce(regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]{0,2}'), false)"),
    ("customer_id_present", "Completeness", "warning", "customer_id IS NULL"),
)


def _rule_rows_sql(predicate: str | None) -> str:
    if predicate is not None:
        return f"{_sql.WITH_CLEAN} SELECT * FROM clean WHERE {predicate}"
    return (f"{_sql.WITH_CLEAN}, g AS (SELECT *, count(*) OVER (PARTITION BY {_sql.SALES_COLUMNS}) AS n, "
            f"row_number() OVER (PARTITION BY {_sql.SALES_COLUMNS}) AS k FROM clean) "
            f"SELECT {_sql.SALES_COLUMNS} FROM g WHERE k > 1")


RULE_ROWS_SQL = {name: _rule_rows_sql(pred) for name, _, _, pred in RULES_SQL}


def _report_sql(source: str, by: str | None = None) -> str:
    """Rule report over CTE ``source`` (optionally per column ``by``)."""
    key = f"{by}, " if by else ""
    counts = ",\n  ".join(
        (f"sum(n - 1) AS r{i}" if pred is None else f"sum(CASE WHEN {pred} THEN n ELSE 0 END) AS r{i}")
        for i, (_, _, _, pred) in enumerate(RULES_SQL))
    grouped = (f"grouped AS (SELECT {key}{_sql.SALES_COLUMNS}, count(*) AS n FROM {source} GROUP BY ALL), "
               f"totals AS (SELECT {key}coalesce(sum(n), 0) AS checked,\n  {counts}\n  FROM grouped"
               f"{' GROUP BY ' + by if by else ''})")
    rows = "\nUNION ALL\n".join(
        f"SELECT {key}{i} AS pos, '{name}' AS rule_name, '{dim}' AS dimension, '{sev}' AS severity, "
        f"CAST(checked AS BIGINT) AS rows_checked, CAST(coalesce(r{i}, 0) AS BIGINT) AS rows_failed FROM totals"
        for i, (name, dim, sev, _) in enumerate(RULES_SQL))
    return grouped, rows


def _status_sql() -> str:
    return ("CASE WHEN rows_failed = 0 THEN 'PASS' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END")


def quality_report_sql(prefix: str, source: str) -> str:
    grouped, rows = _report_sql(source)
    return (f"{prefix}, {grouped}, rules AS ({rows})\n"
            f"SELECT rule_name, dimension, severity, rows_checked, rows_failed, "
            f"{_sql.pct('rows_checked - rows_failed', 'rows_checked')} AS pass_rate, {_status_sql()} AS status "
            f"FROM rules ORDER BY pos")


VALIDATE_CLEAN_SALES_SQL = quality_report_sql(_sql.WITH_CLEAN, "clean")

DQ_GATE_SUMMARY_SQL = f"""WITH report AS ({VALIDATE_CLEAN_SALES_SQL})
SELECT count_if(status = 'PASS') AS passed, count_if(status = 'WARN') AS warned,
       count_if(status = 'FAIL') AS failed,
       CASE WHEN count_if(status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END AS gate FROM report"""

_TYPED_DERIVED = (f"{_sql.FEED_CTES}, typed_derived AS (SELECT *, {_sql.DERIVED} FROM typed)")

DQ_REPORT_RAW_SQL = quality_report_sql(_TYPED_DERIVED, "typed_derived")


def _by_file_sql() -> str:
    grouped, rows = _report_sql("typed_derived", "source_file")
    return (f"{_TYPED_DERIVED}, {grouped}, rules AS ({rows})\n"
            f"SELECT source_file, rule_name, rows_checked, rows_failed, {_status_sql()} AS status FROM rules")


DQ_REPORT_BY_FILE_SQL = _by_file_sql()


def _by_month_sql() -> str:
    grouped, rows = _report_sql("typed_derived", "invoice_month")
    return (f"{_TYPED_DERIVED}, {grouped}, rules AS ({rows})\n"
            f"SELECT invoice_month AS month, rule_name, rows_checked, rows_failed, "
            f"{_sql.pct('rows_checked - rows_failed', 'rows_checked')} AS pass_rate, {_status_sql()} AS status "
            f"FROM rules")


QUALITY_BY_MONTH_SQL = _by_month_sql()
