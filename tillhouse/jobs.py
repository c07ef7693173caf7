"""Ready-to-run warehouse jobs over a folder of tables.

Every job takes a ``SparkSession`` and the folder holding the warehouse's
input tables as Parquet (``drop_files``, ``drop_lines``, ``drop_records``,
``stores``, ``product_categories``, ``products``, ``price_revisions``,
``finance_ledger``) and returns a DataFrame.  Jobs that publish data (the
lake, the star schema) write under the session's ``spark.checkpoint.dir``;
within one Spark application, jobs over the same input folder share one lake
load rather than each reloading it.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators import anomalies, dedup
from tillhouse.operators.normalize import LoadPlan
from tillhouse.operators.temporal import effective_price_join as _price_join
from tillhouse.operators.temporal import product_version_join as _version_join
from tillhouse.plans import (
    audit,
    baskets,
    coverage,
    forecast,
    ingest,
    key_index,
    lake,
    reconcile,
    refresh,
    reports,
    restatements,
    revenue_causes,
    warehouse,
    withdrawals,
)
from tillhouse.schema import EPOCH, LAKE_COLUMNS, SEMICOLON, STANDARD, UNION_COLUMNS
from tillhouse.session import new_work_path
from tillhouse.sources import master
from tillhouse.sources.landing import Landing, file_manifest as _manifest, filename_metadata as _name_meta
from tillhouse.sources.landing import read_table, require_files
from tillhouse.sources.store_files import csv_dialects as _dialects
from tillhouse.sources.store_files import header_columns

DEFAULT_CUTOFF = "2024-07-01T00:00:00+00:00"


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing.read(spark, root)


def _plan(spark: SparkSession, root: str) -> LoadPlan:
    return LoadPlan(_landing(spark, root))


def _load_lines(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated lines of a load, computed from the landing tables without writing."""
    return ingest.lake_lines(_plan(spark, root))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Lake lines as reports see them: the published lake, with its path columns."""
    path, _ = loaded_lake(spark, root)
    return lake.read_lake(spark, path)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- shared lake load ------------------------------------------------------

_loads: dict[tuple, tuple[str, DataFrame]] = {}
_loads_lock = threading.Lock()


def loaded_lake(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Path of a lake loaded (tolerant mode) from ``root``, and its load summary."""
    # A file that lands or changes gives another key, and so a new load.
    listed = F.xxhash64("file_name", "size_bytes", "modified_at").cast("decimal(38,0)")
    state = _t(spark, root, "drop_files").agg(F.count("*"), F.sum(listed)).first()
    key = (spark.sparkContext.applicationId, root, *state)
    with _loads_lock:
        if key not in _loads:
            path = new_work_path(spark, "lake")
            result = ingest.ingest_sales_lake(spark, _landing(spark, root), path)
            _loads[key] = (path, result.summary)
        return _loads[key]


# --- sources ---------------------------------------------------------------


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Sales files ('.csv', '.parquet') of the landing folder; fails when there are none."""
    return require_files(_manifest(_t(spark, root, "drop_files")))


def filename_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Store and business date of every landed file, from its name."""
    return _name_meta(_t(spark, root, "drop_files"))


def csv_dialects(spark: SparkSession, root: str) -> DataFrame:
    """Dialect of every landed CSV file, from its header line."""
    return _dialects(_t(spark, root, "drop_lines"))


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Header columns of every CSV file mapped to canonical columns."""
    return header_columns(_t(spark, root, "drop_lines"))


def validate_drops(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list: rejected files and the first rule each breaks."""
    path = new_work_path(spark, "quarantine")
    _plan(spark, root).rejected().write.parquet(path)
    return spark.read.parquet(path)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every accepted file in the canonical schema."""
    return _plan(spark, root).union()


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw timestamp text and normalised wall-clock ts of every line."""
    return _plan(spark, root).union(with_raw_ts=True).select("source_file", "source_row", "raw_ts", "ts")


def read_csv_standard(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the accepted standard-dialect CSV files."""
    return LoadPlan(_landing(spark, root), dialects=[STANDARD], formats=["csv"]).union()


def read_csv_semicolon(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the accepted semicolon-dialect CSV files."""
    return LoadPlan(_landing(spark, root), dialects=[SEMICOLON], formats=["csv"]).union()


def read_csv_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the accepted epoch-dialect CSV files."""
    return LoadPlan(_landing(spark, root), dialects=[EPOCH], formats=["csv"]).union()


def read_parquet_drop(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the accepted Parquet files."""
    return LoadPlan(_landing(spark, root), formats=["parquet"]).union()


def read_master_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows read from each master table."""
    return master.master_table_counts(spark, root)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Finance ledger with text months and amounts rounded to paise."""
    return reconcile.read_ledger(_t(spark, root, "finance_ledger"))


def first_n(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` lines of every sales file."""
    rows = _plan(spark, root).union()
    w = Window.partitionBy("source_file").orderBy("source_row")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select(*UNION_COLUMNS)


# --- deduplication and fingerprints ---------------------------------------


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and resent rows of the union.

    Copies of a landed line share its key, so keys are counted over the
    union without removing copies, and rows from line positions; no line
    text is shuffled.
    """
    plan = _plan(spark, root)
    rows = ingest.union_row_count(plan).select(F.lit(1).alias("_one"), F.col("rows_before").alias("rows"))
    keys = (
        plan.union(distinct=False)
        .groupBy("store_id", "bill_no", "line_no")
        .agg(F.lit(1).alias("_k"))
        .agg(F.count(F.lit(1)).alias("distinct_keys"))
        .withColumn("_one", F.lit(1))
    )
    return rows.join(keys, "_one").select(
        "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("duplicates")
    )


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The union without resent lines, first file in name order winning."""
    return dedup.keep_first(_plan(spark, root).union(distinct=False))


def dataset_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent fingerprint of the deduplicated lines."""
    return lake.dataset_checksum(_load_lines(spark, root))


def partition_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every lake partition."""
    return lake.partition_checksums(_load_lines(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose copies disagree, with the file whose line is kept."""
    return dedup.conflicting_duplicates(_plan(spark, root).union())


def resend_file_diff(spark: SparkSession, root: str) -> DataFrame:
    """Resent files compared with their originals."""
    plan = _plan(spark, root)
    return dedup.resend_file_diff(plan.union(distinct=False), plan.accepted())


def reused_bill_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Bill numbers a store used on more than one day."""
    return dedup.reused_bill_numbers(_plan(spark, root).union())


def canonical_order(spark: SparkSession, root: str) -> DataFrame:
    """Position of each line in its partition file."""
    return lake.canonical_order(_load_lines(spark, root))


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per lake partition."""
    return lake.partition_row_counts(_load_lines(spark, root))


# --- lake ------------------------------------------------------------------


def ingest_sales_lake(spark: SparkSession, root: str) -> DataFrame:
    """Full tolerant load of the landing folder into a fresh lake; the load summary."""
    path = new_work_path(spark, "lake")
    return ingest.ingest_sales_lake(spark, _landing(spark, root), path).summary


def write_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated lines as a fresh lake; rows and files per partition."""
    path = new_work_path(spark, "lake")
    lines = _load_lines(spark, root).checkpoint(eager=True)
    lake.write_lake(lines, path)
    return lake.written_partitions(spark, path)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Scan of a lake loaded from the landing folder, with path columns."""
    path, _ = loaded_lake(spark, root)
    return lake.read_lake(spark, path)


def read_partition(spark: SparkSession, root: str, store: str = "S01", year: int = 2024, month: int = 10) -> DataFrame:
    """Lines of one store-month, reading only its partition."""
    path, _ = loaded_lake(spark, root)
    return lake.read_partition(spark, path, store, year, month)


def lake_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines in the written lake, read back from storage."""
    path, _ = loaded_lake(spark, root)
    return lake.read_lake(spark, path).agg(F.count(F.lit(1)).alias("rows"))


def partition_footprint(spark: SparkSession, root: str, store: str = "S01", year: int = 2024, month: int = 10) -> DataFrame:
    """Files and bytes a one-store, one-month read avoids."""
    path, _ = loaded_lake(spark, root)
    return lake.partition_footprint(spark, path, store, year, month)


def merge_new_drops(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Load the files landed before ``cutoff``, merge the rest; the merged lake's lines."""
    early, late = ingest.split_landing(_landing(spark, root), cutoff)
    path = new_work_path(spark, "lake")
    ingest.ingest_sales_lake(spark, early, path)
    merged = ingest.merge_new_drops(spark, late, path)
    merged.rejected.write.mode("append").parquet(f"{path}_rejected")
    return lake.read_lake(spark, path).select(*LAKE_COLUMNS)


def lake_key_index(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Load and index the files landed before ``cutoff``, merge the rest by the index; the place of every line's key."""
    early, late = ingest.split_landing(_landing(spark, root), cutoff)
    path, index = new_work_path(spark, "lake"), new_work_path(spark, "key-index")
    ingest.ingest_sales_lake(spark, early, path)
    key_index.build_key_index(spark, path, index)
    key_index.merge_with_index(spark, late, path, index)
    return key_index.read_key_index(spark, index)


def withdraw_files(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """Load all files, then withdraw some, by default the originals of corrected resends; what became of their lines."""
    landing, path = _landing(spark, root), new_work_path(spark, "lake")
    ingest.ingest_sales_lake(spark, landing, path)
    landed = LoadPlan(landing)
    files = withdrawals.corrected_originals(landed.accepted()) if names is None else spark.createDataFrame([(n,) for n in names], "file_name string")
    return withdrawals.withdraw_files(spark, landed, files, path)


def changed_partitions(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Partitions whose content changes when files landed at or after ``cutoff`` are loaded."""
    plan = _plan(spark, root)
    early, _ = ingest.split_landing(plan.landing, cutoff)
    # A file is checked and read by itself, so the lines of the earlier files are among those of all.
    names = early.files.select(F.col("file_name").alias("source_file"))
    before = dedup.keep_first(plan.union(distinct=False).join(names, "source_file", "left_semi"))
    return ingest.changed_partitions(before.select(*LAKE_COLUMNS), ingest.lake_lines(plan))


# --- reports ---------------------------------------------------------------


def revenue_by_store_category(spark: SparkSession, root: str, start: str = "2024-10-01", end: str = "2024-11-01") -> DataFrame:
    """Billed revenue per store and category for a period."""
    return reports.revenue_by_store_category(
        _lines(spark, root),
        _t(spark, root, "stores"),
        _t(spark, root, "products"),
        _t(spark, root, "product_categories"),
        start,
        end,
    )


def revenue_at_historical_price(spark: SparkSession, root: str, periods=reports.DEFAULT_PERIODS) -> DataFrame:
    """Revenue of each period at the list prices in force."""
    return reports.revenue_at_historical_price(
        _lines(spark, root), _t(spark, root, "products"), _t(spark, root, "price_revisions"), periods
    )


def product_version_join(spark: SparkSession, root: str) -> DataFrame:
    """Lake lines with the product version in force on their date."""
    lines = _lines(spark, root).select("store_id", "bill_no", "line_no", "business_date", "product_code")
    return _version_join(lines, _t(spark, root, "products"))


def effective_price_join(spark: SparkSession, root: str) -> DataFrame:
    """Versioned lake lines with the list price in force on their date."""
    lines = _lines(spark, root).select("store_id", "bill_no", "line_no", "business_date", "product_code")
    versioned = _version_join(lines, _t(spark, root, "products"))
    return _price_join(versioned, _t(spark, root, "price_revisions")).select(
        "store_id", "bill_no", "line_no", "business_date", "product_sk", "effective_from", "selling_price"
    )


def signed_amount(spark: SparkSession, root: str) -> DataFrame:
    """Net amount of every lake line."""
    return reports.signed_amounts(_lines(spark, root))


def monthly_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per month."""
    return reports.monthly_net_revenue(_lines(spark, root))


def revenue_three_ways_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Billed, list and net revenue per month."""
    return reports.revenue_three_ways_monthly(
        _lines(spark, root), _t(spark, root, "products"), _t(spark, root, "price_revisions")
    )


def store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines, bills and revenue per store and day."""
    return reports.store_daily_revenue(_lines(spark, root))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Billed revenue per month and category."""
    return reports.category_monthly_revenue(
        _lines(spark, root), _t(spark, root, "products"), _t(spark, root, "product_categories")
    )


def bill_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per bill."""
    return reports.bill_totals(_lines(spark, root))


def line_type_revenue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Billed and net amounts per month and line type."""
    return reports.line_type_revenue_breakdown(_lines(spark, root))


def approx_bills_per_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct bills per store and month."""
    return reports.approx_bills_per_store_month(_lines(spark, root))


def reconcile_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Ledger months compared with calculated net revenue."""
    return reconcile.reconcile_monthly(
        reports.monthly_net_revenue(_lines(spark, root)), _t(spark, root, "finance_ledger")
    )


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Months checked, matched and mismatched."""
    return reconcile.reconcile_summary(reconcile_monthly(spark, root))


# --- audits ----------------------------------------------------------------


def file_audit(spark: SparkSession, root: str, rename_aliases: bool = False) -> DataFrame:
    """Row count and status of every landed CSV file."""
    return audit.file_audit(_landing(spark, root), rename_aliases)


def raw_profile_totals(spark: SparkSession, root: str, rename_aliases: bool = False) -> DataFrame:
    """Totals of the raw CSV profile."""
    return audit.raw_profile_totals(audit.file_audit(_landing(spark, root), rename_aliases))


def line_type_counts(spark: SparkSession, root: str, rename_aliases: bool = False) -> DataFrame:
    """Lines per raw line type value."""
    return audit.line_type_counts(_landing(spark, root), rename_aliases)


def late_drops(spark: SparkSession, root: str, max_days: int = 2) -> DataFrame:
    """Files that landed more than ``max_days`` after their business date."""
    return audit.late_drops(_t(spark, root, "drop_files"), max_days)


def after_midnight_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines stamped on another day than their file's business date."""
    return audit.after_midnight_lines(_lines(spark, root))


def orphan_store_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of stores missing from the store master."""
    return audit.orphan_store_lines(_lines(spark, root), _t(spark, root, "stores"))


def unmatched_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a product version on their date."""
    return audit.unmatched_product_lines(_lines(spark, root), _t(spark, root, "products"))


def overlapping_version_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines matching several product versions."""
    return audit.overlapping_version_lines(_lines(spark, root), _t(spark, root, "products"))


def unpriced_lines(spark: SparkSession, root: str) -> DataFrame:
    """Versioned lines without a list price in force."""
    return audit.unpriced_lines(_lines(spark, root), _t(spark, root, "products"), _t(spark, root, "price_revisions"))


def product_version_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, overlaps and NULL ends in product versions."""
    return anomalies.product_version_anomalies(_t(spark, root, "products"))


def price_revision_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, gaps, overlaps and NULL ends in price revisions."""
    return anomalies.price_revision_anomalies(_t(spark, root, "price_revisions"))


# --- star schema -----------------------------------------------------------


def _warehouse_root(spark: SparkSession) -> str:
    """A folder of its own for every build, so that earlier results stay readable."""
    return new_work_path(spark, "warehouse")


def build_dim_store(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Store dimension, written as dim_store."""
    return warehouse.build_dim_store(_t(spark, root, "stores"), into or _warehouse_root(spark))


def build_dim_category(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Category dimension, written as dim_category."""
    return warehouse.build_dim_category(_t(spark, root, "product_categories"), into or _warehouse_root(spark))


def build_dim_product(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Product dimension with every version, written as dim_product."""
    return warehouse.build_dim_product(_t(spark, root, "products"), into or _warehouse_root(spark))


def build_price_history(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """One version and list price per product and day, written as dim_price."""
    return warehouse.build_dim_price(_t(spark, root, "products"), _t(spark, root, "price_revisions"), into or _warehouse_root(spark))


def build_dim_date(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Calendar dimension over the lake's business dates, written as dim_date."""
    return warehouse.build_dim_date(_lines(spark, root), into or _warehouse_root(spark))


def build_fact_sales(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Line-level fact table from the lake, written as fact_sales."""
    return warehouse.build_fact_sales(_lines(spark, root).select(*LAKE_COLUMNS), into or _warehouse_root(spark))


def star_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the five star tables after building them all."""
    into = _warehouse_root(spark)
    for build in (build_dim_store, build_dim_product, build_dim_category, build_dim_date, build_fact_sales):
        build(spark, root, into)
    return warehouse.star_table_counts(spark, into)


def fact_lake_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Lake and fact lines per month, and whether they agree."""
    path, _ = loaded_lake(spark, root)
    facts = build_fact_sales(spark, root)
    return warehouse.fact_lake_consistency(lake.read_lake(spark, path), facts)


# --- upkeep and explanation --------------------------------------------------


def nightly_refresh(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build all tables from the files landed before ``cutoff``, then refresh them with the rest; figures per month."""
    early, late = ingest.split_landing(_landing(spark, root), cutoff)
    path, ledger = new_work_path(spark, "refreshed"), _t(spark, root, "finance_ledger")
    refresh.build_all(spark, early, ledger, path)
    return refresh.refresh(spark, late, ledger, path)


def revenue_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue of every month as it stood at each month end."""
    return restatements.revenue_as_known(_landing(spark, root))


def explain_ledger_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger month's gap to the calculated revenue, split by cause."""
    return restatements.explain_ledger_gap(_landing(spark, root), _t(spark, root, "finance_ledger"))


def missing_store_days(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without a usable file from a store."""
    return coverage.missing_store_days(_landing(spark, root), _t(spark, root, "stores"))


def missing_bills(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the running bill numbers of every store and series."""
    return coverage.missing_bills(_landing(spark, root))


def bought_together(spark: SparkSession, root: str, min_bills: int = 10) -> DataFrame:
    """Pairs of products that share many bills."""
    return baskets.bought_together(_lines(spark, root), min_bills)


def forecast_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue of every store over the last four weeks, forecast and actual."""
    return forecast.forecast_store_revenue(_lines(spark, root))


def explain_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Each store's change in monthly revenue against the year before, split by cause."""
    return revenue_causes.explain_revenue_change(_lines(spark, root))


def audit_till_prices(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store, month and kind of price that the till charged."""
    return revenue_causes.audit_till_prices(_lines(spark, root), _t(spark, root, "products"), _t(spark, root, "price_revisions"))
