"""Publishing the lake: idempotent loads, strict mode, layout, pruning, merges and fingerprints.

Store files and amounts here are made up for the tests.
"""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import STANDARD_HEADER, make_landing
from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans import ingest, lake
from tillhouse.schema import LAKE_COLUMNS
from tillhouse.session import new_work_path
from tillhouse.sources.landing import Landing


def small_landing(spark, stores=("S01", "S02")):
    csv = {}
    for s in stores:
        csv[f"SALES_{s}_20240101_T0001.csv"] = [
            STANDARD_HEADER,
            "B2,1,P7,1,5.00,SALE,2024-01-01 10:00:00",
            "B1,2,P8,2,6.00,SALE,2024-01-01 10:00:01",
            "B1,1,P9,3,7.00,SALE,2024-01-01 10:00:02",
        ]
        csv[f"SALES_{s}_20240215_T0001.csv"] = [STANDARD_HEADER, "B3,1,P7,1,5.00,SALE,2024-02-15 10:00:00"]
    return make_landing(spark, csv=csv)


def test_load_is_idempotent_and_sorted_one_file_per_partition(spark):
    root = new_work_path(spark, "lake-test")
    landing = small_landing(spark)
    first = ingest.ingest_sales_lake(spark, landing, root).summary.first()
    files_before = sorted(glob.glob(f"{root}/year=*/month=*/store=*/*.parquet"))
    second = ingest.ingest_sales_lake(spark, landing, root).summary.first()
    assert first == second
    assert (first.files_found, first.rows_before, first.rows_after, first.partitions) == (4, 8, 8, 4)
    files = sorted(glob.glob(f"{root}/year=*/month=*/store=*/*.parquet"))
    assert len(files) == 4 and len(files_before) == 4
    assert os.path.exists(f"{root}/year=2024/month=01/store=S01")
    table = pq.read_table([f for f in files if "month=01/store=S01" in f][0]).to_pylist()
    assert [(r["bill_no"], r["line_no"]) for r in table] == [("B1", 1), ("B1", 2), ("B2", 1)]
    back = lake.read_lake(spark, root)
    assert back.count() == 8
    assert back.where((F.col("month") == 1) & (F.col("year") == 2024)).count() == 6


def test_reload_without_a_store_removes_its_partitions(spark):
    root = new_work_path(spark, "lake-test")
    ingest.ingest_sales_lake(spark, small_landing(spark), root)
    ingest.ingest_sales_lake(spark, small_landing(spark, stores=("S01",)), root)
    stores = {r.store for r in lake.read_lake(spark, root).select("store").distinct().collect()}
    assert stores == {"S01"}


def test_strict_load_fails_before_touching_the_lake(spark):
    root = new_work_path(spark, "lake-test")
    ingest.ingest_sales_lake(spark, small_landing(spark), root)
    before = sorted(glob.glob(f"{root}/**/*.parquet", recursive=True))
    base = small_landing(spark)
    bad = make_landing(spark, csv={"SALES_S01_20240301_T0001.csv": [STANDARD_HEADER, "B1,1,P7,x,5.00,SALE,2024-03-01 10:00:00"]})
    mixed = Landing(
        files=base.files.unionByName(bad.files),
        lines=base.lines.unionByName(bad.lines),
        records=base.records.unionByName(bad.records),
    )
    with pytest.raises(ingest.RejectedFilesError):
        ingest.ingest_sales_lake(spark, mixed, root, strict=True)
    assert sorted(glob.glob(f"{root}/**/*.parquet", recursive=True)) == before
    tolerant = ingest.ingest_sales_lake(spark, mixed, root).summary.first()
    assert (tolerant.files_rejected, tolerant.rows_after) == (1, 8)


def test_one_partition_read_prunes(spark):
    root = new_work_path(spark, "lake-test")
    ingest.ingest_sales_lake(spark, small_landing(spark), root)
    counted = lake.read_partition(spark, root, "S02", 2024, 2)
    assert counted.first().rows == 1
    assert lake.read_partition(spark, root, "S09", 2024, 2).first().rows == 0
    scan = lake.read_lake(spark, root).where((F.col("year") == 2024) & (F.col("month") == 2) & (F.col("store") == "S02"))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    fp = lake.partition_footprint(spark, root, "S02", 2024, 2).first()
    assert (fp.total_files, fp.partition_files) == (4, 1)
    assert fp.bytes_avoided == fp.total_bytes - fp.partition_bytes > 0


def test_period_filter_reaches_partitions(spark):
    from tillhouse.plans.reports import in_period

    root = new_work_path(spark, "lake-test")
    ingest.ingest_sales_lake(spark, small_landing(spark), root)
    df = in_period(lake.read_lake(spark, root), "2024-02-01", "2024-03-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "make_date" in plan
    assert df.count() == 2


def test_merge_equals_full_load(spark, data_dir):
    landing = Landing.read(spark, f"{data_dir}/sf0.001")
    early, late = ingest.split_landing(landing, "2024-01-01T00:00:00+00:00")
    root = new_work_path(spark, "lake-test")
    ingest.ingest_sales_lake(spark, early, root)
    before = {(r.year, r.month, r.store): r.rows for r in lake.written_partitions(spark, root).collect()}
    merged = ingest.merge_new_drops(spark, late, root)
    after = lake.read_lake(spark, root).select(*LAKE_COLUMNS)
    full = ingest.lake_lines(LoadPlan(landing))
    assert after.exceptAll(full).count() == 0 and full.exceptAll(after).count() == 0
    touched = {(r.year, r.month, r.store) for r in merged.changed_partitions.collect()}
    now = {(r.year, r.month, r.store): r.rows for r in lake.written_partitions(spark, root).collect()}
    for key, rows in before.items():
        if key not in touched:
            assert now[key] == rows


def test_merge_reads_the_lake_once_to_find_the_winners(spark, monkeypatch):
    root, inputs = new_work_path(spark, "lake-test"), {}
    ingest.ingest_sales_lake(spark, small_landing(spark), root)
    keep = ingest.stored

    def noted(df, name):
        inputs[name] = [path for path in df.inputFiles() if f"{root}/" in path]
        return keep(df, name)

    monkeypatch.setattr(ingest, "stored", noted)
    late = {"SALES_S01_20240101_T0000.csv": [STANDARD_HEADER, "B1,1,P9,3,8.00,SALE,2024-01-01 10:00:02"]}
    merged = ingest.merge_new_drops(spark, make_landing(spark, csv=late), root)
    assert [(r.year, r.month, r.store) for r in merged.changed_partitions.collect()] == [(2024, 1, "S01")]
    assert inputs["contested-lines"] and not inputs["winning-lines"]


def test_load_leaves_the_fingerprint_to_its_readers(spark):
    root = new_work_path(spark, "lake-test")
    summary = ingest.ingest_sales_lake(spark, small_landing(spark), root).summary
    assert any(f"{root}/" in path for path in summary.inputFiles())
    assert summary.first().checksum == lake.dataset_checksum(lake.read_lake(spark, root)).first().checksum


def test_changed_partitions_parses_the_files_once(spark, monkeypatch, tmp_path):
    from tillhouse import jobs
    from tillhouse.operators import normalize

    line = "{},1,P1,1,5.00,SALE,2024-01-01 10:00:00"
    csv = {f"SALES_S01_20240{m}01_T0001.csv": [STANDARD_HEADER, line.format(f"B{m}")] for m in (1, 2)}
    landed = {"SALES_S01_20240201_T0001.csv": dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)}
    landing = make_landing(spark, csv=csv, landed=landed)
    for name in ("files", "lines", "records"):
        getattr(landing, name).write.parquet(f"{tmp_path}/drop_{name}.parquet")
    keep, names = normalize.stored, []
    monkeypatch.setattr(normalize, "stored", lambda df, name: names.append(name) or keep(df, name))
    rows = jobs.changed_partitions(spark, str(tmp_path)).collect()
    assert [(r.month, r.rows_before, r.rows_after, r.change) for r in rows] == [(2, 0, 1, "added")]
    assert names.count("parsed-lines") == 1


def test_checksum_laws(spark):
    landing = small_landing(spark)
    lines = ingest.lake_lines(LoadPlan(landing))
    base = lake.dataset_checksum(lines).first().checksum
    shuffled = lines.repartition(5).withColumn("source_file", F.lit("elsewhere.csv"))
    assert lake.dataset_checksum(shuffled).first().checksum == base
    changed = lines.withColumn("unit_price", F.when(F.col("bill_no") == "B3", F.col("unit_price") + 1).otherwise(F.col("unit_price")))
    assert lake.dataset_checksum(changed).first().checksum != base
    repeated = lines.unionByName(lines.limit(1))
    assert lake.dataset_checksum(repeated).first().checksum != base
    nulled = lines.withColumn("line_type", F.when(F.col("bill_no") == "B3", F.lit(None)).otherwise(F.col("line_type")))
    emptied = lines.withColumn("line_type", F.when(F.col("bill_no") == "B3", F.lit("")).otherwise(F.col("line_type")))
    assert lake.dataset_checksum(nulled).first().checksum != lake.dataset_checksum(emptied).first().checksum
    a = spark.createDataFrame([("ab", "c")], "x string, y string")
    b = spark.createDataFrame([("a", "bc")], "x string, y string")
    from tillhouse.functions.fingerprint import row_digest

    assert a.select(row_digest(["x", "y"])).first()[0] != b.select(row_digest(["x", "y"])).first()[0]


def test_never_replaces_a_folder_it_did_not_write(spark, tmp_path):
    foreign = tmp_path / "not_a_lake"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("made up for the test")
    with pytest.raises(lake.NotALakeError):
        ingest.ingest_sales_lake(spark, small_landing(spark), str(foreign))
    assert (foreign / "keep.txt").read_text() == "made up for the test"


def test_store_without_a_name(spark, tmp_path):
    """A file name may leave the store empty; its partition reads back as an empty text."""
    landing = make_landing(spark, {"SALES__20240101_T1.csv": [STANDARD_HEADER, "B1,1,P7,2,49.50,SALE,2024-01-01 10:00:00"]})
    root = str(tmp_path / "lake")
    ingest.ingest_sales_lake(spark, landing, root)
    assert [(r.store, r.store_id) for r in lake.read_lake(spark, root).collect()] == [("", "")]
    assert lake.read_partition(spark, root, "", 2024, 1).first().rows == 1
    assert lake.partition_footprint(spark, root, "", 2024, 1).first().partition_files == 1
    assert lake.written_partitions(spark, root).first().store == ""
