"""One callable per query, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet`` (``retail_lines`` and the
stored ``wh_*`` tables). Jobs over clean sales, cancellations or rejects read the datasets
written by the clean stage for this input (see :func:`salesflow.plans.cleaned`), so the
deduplication shuffle runs once per input, not once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow import plans
from salesflow.operators import arrivals, baskets, clean, customers, demand, integrity, model, prices, profile, quality, refunds, reports
from salesflow.schemas import REJECTED_LINES, SALES_LINES
from salesflow.sources import read_feed, read_table, read_tables, spread
from salesflow.sources.tables import written_once


# ---------------------------------------------------------------- feed and typing

def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered feed with NA tokens turned into NULL; every row kept."""
    return clean.map_na_tokens(read_feed(spark, data_dir))


def _spread_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.map_na_tokens(spread(read_feed(spark, data_dir)))


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed typed and tidied; fails on an unparseable date or fractional customer id."""
    return clean.type_feed(_spread_raw(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean sales of this input (the clean stage runs once if it has not)."""
    return plans.cleaned(spark, data_dir).read("sales_clean", SALES_LINES)


def _cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.cleaned(spark, data_dir).read("cancellations", SALES_LINES)


def _rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.cleaned(spark, data_dir).read("rejected", REJECTED_LINES)


# ---------------------------------------------------------------- profiling

def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and the Spark type of each of the eight feed columns, as read."""
    return profile.profile_shape(read_raw_feed(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of each feed column, after NA tokens became NULL."""
    return profile.profile_nulls(read_raw_feed(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus identical rows in the feed as read, before any trimming."""
    return profile.profile_duplicates(_spread_raw(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of quantity and unit price over non-NULL values."""
    return profile.profile_numeric(read_raw_feed(spark, data_dir))


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with negative quantity, non-positive price, or an invoice number starting with C."""
    return profile.profile_anomalies(read_raw_feed(spark, data_dir))


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest parsed invoice date of the feed."""
    return profile.profile_date_range(typed_feed(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers, stock codes and countries of the feed as read."""
    return profile.profile_cardinality(_spread_raw(spark, data_dir))


def approx_profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the distinct customers, stock codes and countries."""
    return profile.approx_profile_cardinality(read_raw_feed(spark, data_dir))


def profile_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile of the feed in one (metric, column_name, value) table."""
    raw = _spread_raw(spark, data_dir)
    return profile.profile_raw_feed(raw, clean.type_feed(raw))


# ---------------------------------------------------------------- cleaning (lazy views)

def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once after typing, with copies and export files."""
    return clean.duplicate_groups(typed_feed(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per reason, most frequent first."""
    return clean.reject_reason_counts(_rejected(spark, data_dir))


def post_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad quantities or prices left in clean sales, and negative quantities among rejects."""
    return clean.post_clean_audit(_clean(spark, data_dir), _rejected(spark, data_dir))


def reclean_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts of cleaning the clean sales again; nothing may be removed or rejected."""
    return clean.recleaned_route_counts(_clean(spark, data_dir))


def late_arrivals_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: landing time, lines, and lines that arrived late."""
    return arrivals.late_arrivals_by_file(typed_feed(spark, data_dir))


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's net revenue moved as late lines landed."""
    return arrivals.month_restatements(typed_feed(spark, data_dir))


# ---------------------------------------------------------------- quality

def _rule_rows(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.failing_rows(_clean(spark, data_dir), quality.rule_by_name(name))
    job.__name__ = f"dq_{name}"
    job.__doc__ = f"Clean sales rows failing the quality rule '{name}'."
    return job


dq_required_columns_not_null = _rule_rows("required_columns_not_null")
dq_quantity_positive = _rule_rows("quantity_positive")
dq_unit_price_positive = _rule_rows("unit_price_positive")
dq_invoice_no_eight_digits = _rule_rows("invoice_no_eight_digits")
dq_no_duplicate_rows = _rule_rows("no_duplicate_rows")
dq_line_total_consistent = _rule_rows("line_total_consistent")
dq_invoice_date_in_range = _rule_rows("invoice_date_in_range")
dq_country_not_empty = _rule_rows("country_not_empty")
dq_quantity_at_most_10000 = _rule_rows("quantity_at_most_10000")
dq_unit_price_at_most_1000 = _rule_rows("unit_price_at_most_1000")
dq_stock_code_looks_like_product = _rule_rows("stock_code_looks_like_product")
dq_customer_id_present = _rule_rows("customer_id_present")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-rule report over the clean sales (computed, not stored)."""
    return quality.quality_report(_clean(spark, data_dir))


def dq_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, warned and failed rules of the clean-sales report, and the gate verdict."""
    return quality.gate_summary(quality_report(spark, data_dir))


def _typed_with_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.with_derived(typed_feed(spark, data_dir))


def dq_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve rules over the typed feed before deduplication and routing."""
    typed = _typed_with_derived(spark, data_dir)
    return quality.quality_report(typed, key_columns=quality.SALES_KEY)


def dq_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failures per export file over the typed feed."""
    typed = _typed_with_derived(spark, data_dir)
    return quality.quality_report_by(typed, "source_file", key_columns=quality.SALES_KEY)


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failures and pass rates per invoice month of the delivered feed."""
    return quality.quality_by_month(_typed_with_derived(spark, data_dir))


# ---------------------------------------------------------------- modelling (lazy views)

def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table: distinct known customers with a clean sale."""
    return model.build_customers(_clean(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product table: one row per stock code with its most frequent description and flag."""
    return model.build_products(_clean(spark, data_dir))


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice headers: earliest line time, customer and country per clean invoice."""
    return model.build_invoices(_clean(spark, data_dir))


def build_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice items: every clean line projected to the item columns."""
    return model.build_invoice_items(_clean(spark, data_dir))


def build_cancellation_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation items: every cancellation line with its own date and customer."""
    return model.build_cancellation_items(_cancellations(spark, data_dir))


def product_description_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under several descriptions and how the stored one is chosen."""
    return model.product_description_ties(_clean(spark, data_dir))


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoices whose lines carry several customers or countries."""
    return integrity.invoice_conflicts(_clean(spark, data_dir))


def invoice_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose lines carry different times, and the largest spread."""
    return integrity.invoice_time_gaps(_clean(spark, data_dir))


# ---------------------------------------------------------------- stored warehouse

def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references in the stored warehouse tables."""
    inv, items, cust, prod = read_tables(spark, data_dir, "wh_invoices", "wh_invoice_lines",
                                         "wh_customers", "wh_products")
    return integrity.foreign_key_check(inv, items, cust, prod)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse's unique keys, flag and positivity constraints."""
    prod, cust, inv, items = read_tables(spark, data_dir, "wh_products", "wh_customers",
                                         "wh_invoices", "wh_invoice_lines")
    return integrity.constraint_check(prod, cust, inv, items)


def product_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products per product flag."""
    return integrity.product_split(read_table(spark, data_dir, "wh_products"))


def redelivered_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed invoices already stored, and whether their lines changed."""
    inv, items = read_tables(spark, data_dir, "wh_invoices", "wh_invoice_lines")
    return integrity.redelivered_invoices(_clean(spark, data_dir), inv, items)


def _sales(spark: SparkSession, data_dir: str):
    return read_tables(spark, data_dir, "wh_invoices", "wh_invoice_lines")


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue, invoices and average order value per month."""
    return reports.revenue_by_month(*_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten real products by gross revenue."""
    items, prod = read_tables(spark, data_dir, "wh_invoice_lines", "wh_products")
    return reports.top_products(items, prod)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten known customers by gross revenue."""
    return reports.top_customers(*_sales(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, known customers and share of all revenue per country."""
    return reports.revenue_by_country(*_sales(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of cancellation documents among all documents."""
    inv, canc = read_tables(spark, data_dir, "wh_invoices", "wh_cancel_lines")
    return reports.cancellation_rate(inv, canc)


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross sales, cancellations and net revenue per month."""
    return reports.net_revenue_by_month(*read_tables(spark, data_dir, "wh_invoices",
                                                     "wh_invoice_lines", "wh_cancel_lines"))


def top_products_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten real products by sales plus signed cancellations."""
    return reports.top_products_net(*read_tables(spark, data_dir, "wh_invoice_lines",
                                                 "wh_cancel_lines", "wh_products"))


def non_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored codes classified as fees, postage or vouchers."""
    return reports.non_product_codes(read_table(spark, data_dir, "wh_products"))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly dashboard row with revenue, invoices and cancellation rate."""
    return reports.monthly_kpis(*read_tables(spark, data_dir, "wh_invoices", "wh_invoice_lines",
                                             "wh_cancel_lines"))


def country_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue, invoices and known customers per country and month."""
    return reports.country_month_revenue(*_sales(spark, data_dir))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: gross, cancelled, net, orders and first and last order."""
    return reports.customer_value_summary(*read_tables(spark, data_dir, "wh_invoices",
                                                       "wh_invoice_lines", "wh_cancel_lines"))


def unmatched_cancellation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled stock codes missing from the product table."""
    canc, prod = read_tables(spark, data_dir, "wh_cancel_lines", "wh_products")
    return reports.unmatched_cancellation_codes(canc, prod)


def product_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real product: units sold, units cancelled and the cancelled share."""
    return reports.product_cancellation_rates(*read_tables(spark, data_dir, "wh_invoice_lines",
                                                           "wh_cancel_lines", "wh_products"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers by first-order month, with activity in later months."""
    return reports.customer_cohorts(*_sales(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancellation with the sales it returns units to, latest first."""
    return refunds.match_cancellations(*read_tables(spark, data_dir, "wh_invoices", "wh_invoice_lines", "wh_cancel_lines"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of real products that share at least 1% of all baskets."""
    return baskets.products_bought_together(*read_tables(spark, data_dir, "wh_invoice_lines", "wh_products"))


def rebooked_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancellation with the sales that made up for it within seven days."""
    return refunds.rebooked_cancellations(*read_tables(spark, data_dir, "wh_invoices", "wh_invoice_lines", "wh_cancel_lines"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 by recency, frequency and amount."""
    return customers.rfm_scores(customer_value_summary(spark, data_dir), read_table(spark, data_dir, "wh_invoices"))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units per product for the next four weeks, and for the last four to prove the forecast on."""
    return demand.forecast_demand(written_once(demand.weekly_sales(
        *read_tables(spark, data_dir, "wh_invoices", "wh_invoice_lines", "wh_products"))))
