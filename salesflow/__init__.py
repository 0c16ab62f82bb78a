"""salesflow: turn raw retail line items into trustworthy tables and reports with Spark.

The library is organised by what each part does:

* ``salesflow.sources``   – reading the feed and stored tables, writing datasets, CSV reports
  and versioned snapshots.
* ``salesflow.functions`` – reusable Column expressions (stripping, NA tokens, date parsing,
  exact rounding of money and ratios).
* ``salesflow.operators`` – DataFrame -> DataFrame transformations: profiling, cleaning,
  quality rules, warehouse modelling, integrity checks and reports.
* ``salesflow.plans``     – the stages (clean, validate, load, report) and the end-to-end refresh,
  resume and merge flows that write and verify stored outputs.
* ``salesflow.streaming`` – the same cleaning and per-file quality as Structured Streaming jobs.
* ``salesflow.jobs``      – one callable per query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
