"""Taking files out of the lake for good.

A withdrawn file's lines leave the lake, and the lines that they had displaced come back: for each of
its keys the next line by the first-wins rule. The withdrawn files are remembered beside the lake, and
later loads and merges leave them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_first
from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans.ingest import emptied_folders, null_safe, renamed, withdrawn_path
from tillhouse.plans.lake import empty_partitions, scan_partitions, with_partition_columns, write_lake
from tillhouse.schema import LAKE_COLUMNS, LINE_KEY, PARTITION_COLUMNS
from tillhouse.session import stored
from tillhouse.sources.landing import with_name_metadata

_LINES = "file_name string, store_id string, bill_no string, line_no int"


def corrected_originals(files: DataFrame) -> DataFrame:
    """Names of the files among ``files`` of which a corrected resend ('_V2' after the stem) is there too."""
    stems = files.select("file_name", F.regexp_replace("file_name", r"[.][^.]*$", "").alias("stem"))
    resends = stems.where(F.col("stem").endswith("_V2")).select(F.regexp_replace("stem", "_V2$", "").alias("stem"))
    return stems.join(resends, "stem", "left_semi").select("file_name")


def withdraw_files(spark: SparkSession, landed: LoadPlan, names: DataFrame, lake_root: str) -> DataFrame:
    """Withdraw the files listed in ``names`` (``file_name``) from the lake at ``lake_root``.

    ``landed`` is a load of all landed files, where displaced lines are looked up; withdrawn files may be
    among them. Returns one row per file: ``lines_before`` it had in the lake, ``lines_replaced`` whose
    key is still there afterwards, and ``lines_gone``. Partitions without a changed line are left as they
    are. The lines to withdraw are saved before the lake changes, so a withdrawal that was stopped is
    simply run again. An index of the lake's keys must be built anew afterwards.
    """
    memory = withdrawn_path(lake_root)
    names = stored(names.select("file_name").where("file_name is not null").distinct(), "withdrawn-names")
    # A file's lines all lie in the partition that its name gives.
    homes = with_partition_columns(with_name_metadata(names)).where("business_date is not null and store is not null")
    present = scan_partitions(spark, lake_root, homes.select(*PARTITION_COLUMNS)).withColumnRenamed("source_file", "file_name")
    names.write.mode("append").parquet(f"{memory}/files")
    present.join(names, "file_name", "left_semi").select("file_name", *LINE_KEY).write.mode("append").parquet(f"{memory}/lines")

    withdrawn = spark.read.schema("file_name string").parquet(f"{memory}/files").distinct().withColumnRenamed("file_name", "source_file")
    lost = spark.read.schema(_LINES).parquet(f"{memory}/lines").join(names, "file_name", "left_semi").distinct()
    keys = renamed(lost, LINE_KEY, "_l_")
    others = landed.union(distinct=False).join(withdrawn, "source_file", "left_anti")
    others = others.join(keys, null_safe(others, keys, LINE_KEY, "_l_"), "left_semi")
    returned = stored(with_partition_columns(keep_first(others).select(*LAKE_COLUMNS)), "returned-lines")

    affected = homes.select(*PARTITION_COLUMNS).unionByName(returned.select(*PARTITION_COLUMNS)).distinct()
    lake = scan_partitions(spark, lake_root, affected).withColumn("store", F.coalesce("store", F.lit("")))
    ident = ["source_file", *LINE_KEY]
    old = renamed(lake, ident, "_o_")
    arriving = returned.join(old, null_safe(returned, old, ident, "_o_"), "left_anti")
    leaving = lake.join(withdrawn, "source_file", "left_semi")
    touched = stored(leaving.select(*PARTITION_COLUMNS).unionByName(arriving.select(*PARTITION_COLUMNS)).distinct(), "touched-partitions")

    lake = scan_partitions(spark, lake_root, touched)
    back = renamed(returned, LINE_KEY, "_r_")
    kept = lake.join(withdrawn, "source_file", "left_anti")
    kept = kept.join(back, null_safe(kept, back, LINE_KEY, "_r_"), "left_anti").select(*LAKE_COLUMNS)
    rewritten = stored(kept.unionByName(returned.join(touched, PARTITION_COLUMNS, "left_semi").select(*LAKE_COLUMNS)), "rewritten-lines")
    emptied = emptied_folders(lake, touched, rewritten)
    write_lake(rewritten, lake_root, mode="partitions")
    empty_partitions(spark, emptied)

    replaced = lost.join(back.withColumn("_back", F.lit(True)), null_safe(lost, back, LINE_KEY, "_r_"), "left")
    counts = replaced.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_before"), F.count("_back").alias("lines_replaced"))
    report = names.join(counts, "file_name", "left").na.fill(0)
    return report.withColumn("lines_gone", F.col("lines_before") - F.col("lines_replaced"))
