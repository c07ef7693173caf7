"""The landing folder of daily store files, as three tables.

A landing folder is described by

* ``files``: one row per landed file (``file_name``, ``size_bytes``,
  ``modified_at``), the folder listing;
* ``lines``: one row per text line of every non-Parquet file
  (``file_name``, ``line_index``, ``text``), as a text read gives it; line 0
  is a CSV file's header;
* ``records``: the rows of the Parquet files, read into columns
  (``file_name``, ``row_index``, ``bill_no``, ``line_no``, ``product_code``,
  ``qty``, ``unit_price``, ``line_type``, ``ts_epoch``, ``ts_text``).

A line table may hold the same (file_name, line_index) more than once; such
rows are copies of one physical line and count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_yyyymmdd


@dataclass(frozen=True)
class Landing:
    files: DataFrame
    lines: DataFrame
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landing":
        """Landing tables stored as ``drop_files``, ``drop_lines`` and ``drop_records`` Parquet under ``root``."""
        return cls(
            files=read_table(spark, root, "drop_files"),
            lines=read_table(spark, root, "drop_lines"),
            records=read_table(spark, root, "drop_records"),
        )

    def only_files(self, files: DataFrame) -> "Landing":
        """The same folder restricted to the files listed in ``files`` (a ``file_name`` column)."""
        names = files.select("file_name")
        return Landing(
            files=self.files.join(names, "file_name", "left_semi"),
            lines=self.lines.join(names, "file_name", "left_semi"),
            records=self.records.join(names, "file_name", "left_semi"),
        )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_name_metadata(files: DataFrame) -> DataFrame:
    """``files`` with store and business date taken from the file name only.

    The stem (name without its last '.' and what follows) is split on '_':
    the second token is the store and the third the business date as
    yyyyMMdd.  Later tokens, such as a '_V2' resend marker, are ignored, so a
    resend keeps its original's store and date.
    """
    name = F.col("file_name")
    has_dot = F.instr(name, ".") > 0
    stem = F.regexp_replace(name, r"[.][^.]*$", "")
    extension = F.when(has_dot, F.lower(F.regexp_extract(name, r"[.]([^.]*)$", 1)))
    tokens = F.split(stem, "_")
    return files.withColumns(
        {
            "stem": stem,
            "extension": extension,
            "store_id": F.get(tokens, 1),
            "business_date": parse_yyyymmdd(F.get(tokens, 2)),
            "has_three_tokens": F.size(tokens) >= 3,
        }
    )


def filename_metadata(files: DataFrame) -> DataFrame:
    """Store and business date of every landed file, taken from its name only."""
    return with_name_metadata(files).select("file_name", "stem", "extension", "store_id", "business_date")


def file_manifest(files: DataFrame) -> DataFrame:
    """The sales files a load takes: names ending exactly in '.csv' or '.parquet'."""
    name = F.col("file_name")
    fmt = F.when(name.endswith(".csv"), F.lit("csv")).when(name.endswith(".parquet"), F.lit("parquet"))
    return (
        files.where(name.endswith(".csv") | name.endswith(".parquet"))
        .select("file_name", fmt.alias("format"), "size_bytes", "modified_at")
    )


def require_files(manifest: DataFrame) -> DataFrame:
    """``manifest`` itself, after checking that it lists at least one file."""
    if manifest.isEmpty():
        raise RuntimeError("No sales files found in the landing folder.")
    return manifest
