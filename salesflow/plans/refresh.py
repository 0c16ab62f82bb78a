"""End-to-end refresh and its restart: clean -> validate (gate) -> load (verify) -> report.

Stages publish through one snapshot store. A stage that raises, or whose gate or checks
fail, publishes nothing, so the warehouse tables and report files stay those of the last
successful run. A restart looks up which stages were already published for the same input
fingerprint, reuses them and runs only the rest; writes of an interrupted attempt sit in
unpublished version folders and are never read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesflow.config import DEFAULT, Settings
from salesflow.plans import stages
from salesflow.schemas import CANCELLATION_ITEMS, INVOICE_ITEMS, INVOICES, PRODUCTS
from salesflow.sources.snapshots import SnapshotStore, new_version

_LOG = logging.getLogger(__name__)

STAGES = ("clean", "validate", "load", "report")
OK, FAILED, SKIPPED = "OK", "FAILED", "SKIPPED"
STAGE_STATUS = T.StructType([T.StructField("stage", T.StringType()),
                             T.StructField("status", T.StringType()),
                             T.StructField("rows", T.LongType())])


def _warehouse(store: SnapshotStore) -> dict[str, DataFrame]:
    return {
        "invoices": store.read("invoices", INVOICES),
        "invoice_items": store.read("invoice_items", INVOICE_ITEMS),
        "cancellation_items": store.read("cancellation_items", CANCELLATION_ITEMS),
        "products": store.read("products", PRODUCTS),
    }


def refresh(spark: SparkSession, raw: DataFrame, store: SnapshotStore, key: str,
            settings: Settings = DEFAULT, reuse: bool = False,
            before_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Run the four stages in order and return one (stage, status, rows) row per stage.

    With ``reuse``, stages already published in ``store`` for the same ``key`` (and all
    stages before them) are not run again and report their recorded rows. If another input was
    refreshed since, what they published is made current again once all stages have succeeded. ``before_stage``
    is called with each stage name before it runs (for monitoring or to stop a run)."""
    version = new_version()
    results: list[tuple[str, str, int | None]] = []
    failed = False
    reusable = reuse
    pending_load: Future | None = None
    with ThreadPoolExecutor(max_workers=1) as background:
        for stage in STAGES:
            if failed:
                results.append((stage, SKIPPED, None))
                continue
            done = store.last_commit(stage, key) if reusable else None
            if done is not None:
                results.append((stage, OK, done.rows))
                continue
            reusable = False  # later stages depend on this one's fresh outputs
            if stage == "load" and pending_load is not None:
                # Written while the quality gate was evaluated; published only now that the
                # gate has passed.
                try:
                    prepared = pending_load.result()
                    stages.publish_load(store, version, key, prepared)
                    results.append((stage, OK, prepared.item_rows))
                except Exception:
                    _LOG.exception("stage %s failed", stage)
                    failed = True
                    results.append((stage, FAILED, None))
                continue
            if before_stage is not None:
                before_stage(stage)
            if stage == "validate":
                # The load only writes unpublished versions, so it can run alongside the
                # validation; nothing of it becomes visible unless the gate passes.
                if before_stage is not None:
                    before_stage("load")
                pending_load = background.submit(stages.prepare_load, spark, store.built_from(key), version, settings)
            try:
                rows = _run_stage(spark, stage, raw, store, version, key, settings)
                results.append((stage, OK, rows))
            except Exception as error:  # a stage failure is reported, not propagated
                if isinstance(error, KeyboardInterrupt):
                    raise
                _LOG.exception("stage %s failed", stage)
                failed = True
                results.append((stage, FAILED, None))
        if reuse and not failed:
            _make_current(store, key)
        if pending_load is not None:
            pending_load.exception()  # wait for it; a load after a failed gate is discarded
    return spark.createDataFrame(results, STAGE_STATUS)


def _make_current(store: SnapshotStore, key: str) -> None:
    """Publish again what this input gave, in one commit, where another input's tables are current."""
    own = store.built_from(key).current()
    if any(store.current()[name] != path for name, path in own.items()):
        store.commit(new_version(), "resume", key, own)


def _run_stage(spark: SparkSession, stage: str, raw: DataFrame, store: SnapshotStore,
               version: str, key: str, settings: Settings) -> int:
    if stage == "clean":
        return stages.run_clean(spark, raw, store, version, key, settings).route_counts["clean"]
    if stage == "validate":
        return len(stages.run_validate(spark, store, version, key, settings))
    if stage == "load":
        checks = stages.run_load(spark, store, version, key, settings).collect()
        return int(checks[0]["actual"])
    return stages.run_reports_stage(spark, store, version, key, _warehouse(store.built_from(key)), settings).count()
