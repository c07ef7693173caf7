"""Validation of landed files and their union into canonical sales lines.

A load takes every '.csv' and '.parquet' file of the landing folder, rejects
the files that break a rule and normalises the lines of the others into one
schema (``tillhouse.schema.UNION_SCHEMA``).  The rules, checked in order, are

1. ``bad_name``: the name has fewer than three '_'-separated tokens or its
   third token is not a real yyyyMMdd date;
2. ``empty``: a zero-byte file, or a CSV file without a header line;
3. ``missing_column``: a CSV header lacks a required column after aliases
   are renamed;
4. ``bad_value``: a data line has more fields than its header, or a present
   ts, line_no, qty or unit_price does not parse.

Only the names of rejected files are aggregated; lines stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import UNION_COLUMNS
from tillhouse.session import stored
from tillhouse.sources.landing import Landing, file_manifest, with_name_metadata
from tillhouse.sources.store_files import (
    VALUE_FIELDS,
    csv_layouts,
    missing_required,
    parse_csv_lines,
    parse_parquet_records,
)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster when its scan yields fewer tasks than cores.

    Parsing is CPU-bound and a scan cannot split a Parquet row group, so a few
    large row groups would leave most cores idle.  Large inputs already have
    more splits than cores and are left as they are (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(2 * cores)
    return df


class LoadPlan:
    """Everything a load derives from a landing folder.

    Each file's text is parsed once, into a stored table of typed lines; validation and all results
    read that table. ``dialects`` and ``formats`` restrict the files that are parsed.
    """

    def __init__(
        self, landing: Landing, zone: str = "UTC", dialects: Sequence[str] | None = None, formats: Sequence[str] = ("csv", "parquet")
    ):
        self.landing = landing
        self.zone = zone
        self._dialects = dialects
        self._formats = formats

    def manifest(self) -> DataFrame:
        return file_manifest(self.landing.files).where(F.col("format").isin(*self._formats))

    @cached_property
    def _layouts(self) -> DataFrame:
        layouts = csv_layouts(self.landing.lines)
        return stored(layouts.where(F.col("dialect").isin(*self._dialects)) if self._dialects else layouts, "layouts")

    def layouts(self) -> DataFrame:
        """One row per CSV file with a header (see :func:`csv_layouts`)."""
        return self._layouts

    @cached_property
    def _parsed(self) -> DataFrame:
        """Typed lines of all files, ``line`` being their position from 1."""
        parts = []
        if "csv" in self._formats:
            data = self.landing.lines.where(F.col("line_index") >= 1).select("file_name", "line_index", "text")
            parts.append(parse_csv_lines(spread(data), self.layouts(), self.zone).withColumn("line", F.col("line_index").cast("int")))
        if "parquet" in self._formats:
            records = parse_parquet_records(self.landing.records, self.zone)
            parts.append(records.withColumn("line", (F.col("row_index") + 1).cast("int")))
        parts = [p.select("file_name", "line", *VALUE_FIELDS, "raw_ts", "bad_value") for p in parts]
        return stored(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), "parsed-lines")

    @cached_property
    def _checks(self) -> DataFrame:
        lines = self._parsed.groupBy("file_name").agg(
            F.max("bad_value").alias("has_bad_value"), F.count(F.lit(1)).alias("_rows"), F.max("line").cast("bigint").alias("_last")
        )
        checked = with_name_metadata(self.manifest()).join(self.layouts(), "file_name", "left").join(lines, "file_name", "left")
        is_csv = F.col("format") == "csv"
        reason = (
            F.when(~F.col("has_three_tokens") | F.col("business_date").isNull(), F.lit("bad_name"))
            .when((F.col("size_bytes") == 0) | (is_csv & F.col("dialect").isNull()), F.lit("empty"))
            .when(is_csv & missing_required(), F.lit("missing_column"))
            .when(F.coalesce(F.col("has_bad_value"), F.lit(False)), F.lit("bad_value"))
        )
        # A line table holds every position of a CSV file and copies only repeat one.
        count = F.coalesce(F.when(is_csv, F.col("_last")).otherwise(F.col("_rows")), F.lit(0))
        checked = checked.withColumns({"reason": reason, "n_lines": count, "has_copies": F.coalesce(F.col("_rows") > count, F.lit(False))})
        return stored(checked.drop("has_bad_value", "_rows", "_last"), "file-checks")

    def file_checks(self) -> DataFrame:
        """One row per manifest file: name metadata, layout, ``reason`` if rejected and ``n_lines``, its data lines."""
        return self._checks

    def rejected(self) -> DataFrame:
        """Quarantine list: ``file_name`` and the first rule broken."""
        return self.file_checks().where(F.col("reason").isNotNull()).select("file_name", "reason")

    def accepted(self) -> DataFrame:
        """Files a load takes, with store, business date and format."""
        files = self.file_checks().where(F.col("reason").isNull())
        if self._dialects:
            files = files.where(F.col("dialect").isin(*self._dialects))
        return files.select("file_name", "format", "dialect", "store_id", "business_date", "n_lines", "has_copies")

    def union(self, distinct: bool = True, with_raw_ts: bool = False) -> DataFrame:
        """Canonical lines of every accepted file (see :func:`union_sources`).

        A caller whose result cannot change under copies of a line, such as a first-wins
        deduplication, can keep them with ``distinct=False``. ``with_raw_ts`` adds the timestamp
        field as written (``raw_ts``).
        """
        files = self.accepted().select("file_name", "store_id", "business_date", "has_copies")
        columns = [*UNION_COLUMNS, *(["raw_ts"] if with_raw_ts else [])]

        def lines_of(files: DataFrame) -> DataFrame:
            named = self._parsed.join(files, "file_name").withColumnsRenamed({"file_name": "source_file", "line": "source_row"})
            return named.select(*columns)

        if not distinct:
            return lines_of(files)
        # Only the lines of files that hold copies are shuffled to drop them.
        copied = lines_of(files.where("has_copies")).dropDuplicates(["source_file", "source_row"])
        return lines_of(files.where("not has_copies")).unionByName(copied)


def validate_drops(landing: Landing, zone: str = "UTC") -> DataFrame:
    """Every landed sales file a load must reject, with the first rule it breaks."""
    return LoadPlan(landing, zone).rejected()


def union_sources(landing: Landing, zone: str = "UTC") -> DataFrame:
    """One canonical row per data line of every accepted CSV and Parquet file.

    ``source_row`` is the CSV line index (the header is line 0) or the
    Parquet row index plus one.  Repeated lines within a file are kept.
    """
    return LoadPlan(landing, zone).union()
