"""Merges by the key index, withdrawn files and missing bills."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from helpers import STANDARD_HEADER, make_landing

from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans import key_index, withdrawals
from tillhouse.plans.coverage import missing_bills
from tillhouse.plans.ingest import ingest_sales_lake
from tillhouse.plans.lake import read_lake
from tillhouse.schema import LAKE_COLUMNS

LINE = "{},{},P7,{},10.00,SALE,2024-01-01 10:00:00".format

OLD = {
    "SALES_S1_20240105_T1.csv": [STANDARD_HEADER, LINE("B1", 1, 1), LINE("", "", 9)],
    "SALES_S1_20240205_T1.csv": [STANDARD_HEADER, LINE("B2", 1, 2)],
    "SALES_S1_20240305_T1.csv": [STANDARD_HEADER, LINE("B3", 1, 3)],
    "SALES__20240305_T1.csv": [STANDARD_HEADER, LINE("B3", 1, 4)],
}
# B2 moves from February, which it leaves empty, to January; B3 of S1 stays where it is.
NEW = {
    "SALES_S1_20240106_T1.csv": [STANDARD_HEADER, LINE("B2", 1, 5)],
    "SALES_S1_20240405_T1.csv": [STANDARD_HEADER, LINE("B3", 1, 6), LINE("", "", 7), LINE("B3", 2, 8)],
    "SALES_S2_20240405_T1.csv": [STANDARD_HEADER, LINE("B1", 1, 7)],
    "SALES_S2_x_T1.csv": [STANDARD_HEADER],
}


@pytest.fixture(autouse=True)
def few_buckets(monkeypatch):
    monkeypatch.setattr(key_index, "BUCKETS", 2)


def lines(spark, root):
    return sorted(map(str, read_lake(spark, root).select(*LAKE_COLUMNS).collect()))


def full_load(spark, files, root):
    ingest_sales_lake(spark, make_landing(spark, files), root)
    return lines(spark, root)


def files_of(root, partition):
    return sorted(p.name for p in (root / partition).iterdir())


@pytest.mark.parametrize("stop", [None, "empty_partitions", "_add"])
def test_merge_with_index_equals_a_full_load(spark, tmp_path, monkeypatch, stop):
    whole, root, index = str(tmp_path / "whole"), str(tmp_path / "lake"), str(tmp_path / "index")
    expected = full_load(spark, {**OLD, **NEW}, whole)
    full_load(spark, OLD, root)
    key_index.build_key_index(spark, root, index)
    march = files_of(tmp_path / "lake", "year=2024/month=03/store=S1")
    first = dict(list(NEW.items())[:1]) if stop else NEW
    if stop:
        with monkeypatch.context() as patch:
            patch.setattr(key_index, stop, lambda *_, **__: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                key_index.merge_with_index(spark, make_landing(spark, first), root, index)
        with pytest.raises(key_index.UnfinishedMergeError):
            key_index.build_key_index(spark, root, index)
    merged = key_index.merge_with_index(spark, make_landing(spark, NEW), root, index)
    assert [r.reason for r in merged.rejected.collect()] == ["bad_name"]
    assert lines(spark, root) == expected
    assert files_of(tmp_path / "lake", "year=2024/month=03/store=S1") == march

    places = sorted(map(str, key_index.read_key_index(spark, index).collect()))
    assert places == sorted(map(str, read_lake(spark, whole).select(*key_index.INDEX_COLUMNS).collect()))
    key_index.build_key_index(spark, root, index)
    assert sorted(map(str, key_index.read_key_index(spark, index).collect())) == places


def test_merge_opens_only_the_partitions_it_changes(spark, tmp_path):
    root, index = str(tmp_path / "lake"), str(tmp_path / "index")
    full_load(spark, OLD, root)
    key_index.build_key_index(spark, root, index)
    # Any read of this partition would fail.
    for file in (tmp_path / "lake/year=2024/month=03/store=S1").glob("*.parquet"):
        file.write_bytes(b"no Parquet file, written by this test")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    changed = key_index.merge_with_index(spark, make_landing(spark, NEW), root, index).changed_partitions
    assert {(r.month, r.store) for r in changed.collect()} == {(1, "S1"), (2, "S1"), (4, "S1"), (4, "S2")}


@pytest.mark.parametrize("stop", [None, "empty_partitions"])
def test_withdrawn_files_leave_the_lines_they_had_displaced(spark, tmp_path, monkeypatch, stop):
    """February's file had displaced a line of May's; January's resend replaces its original."""
    landed = {
        **OLD,
        "SALES_S1_20240105_T1_V2.csv": [STANDARD_HEADER, LINE("B1", 1, 8), LINE("B9", 1, 1)],
        "SALES_S1_20240505_T1.csv": [STANDARD_HEADER, LINE("B2", 1, 6)],
    }
    gone = ["SALES_S1_20240105_T1.csv", "SALES_S1_20240205_T1.csv"]
    left = {name: texts for name, texts in landed.items() if name not in gone}
    root = str(tmp_path / "lake")
    expected = full_load(spark, left, str(tmp_path / "whole"))
    full_load(spark, landed, root)
    march = files_of(tmp_path / "lake", "year=2024/month=03/store=S1")
    landing = make_landing(spark, landed)
    plan = LoadPlan(landing)
    assert [r.file_name for r in withdrawals.corrected_originals(plan.accepted()).collect()] == gone[:1]
    names = spark.createDataFrame([(n,) for n in [*gone, "SALES_S7_20240105_T1.csv"]], "file_name string")
    if stop:
        with monkeypatch.context() as patch:
            patch.setattr(withdrawals, stop, lambda *_, **__: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                withdrawals.withdraw_files(spark, plan, names, root)
    for _ in range(2):
        report = {tuple(r) for r in withdrawals.withdraw_files(spark, plan, names, root).collect()}
        assert report == {(gone[0], 2, 1, 1), (gone[1], 1, 1, 0), ("SALES_S7_20240105_T1.csv", 0, 0, 0)}
        assert lines(spark, root) == expected
        assert files_of(tmp_path / "lake", "year=2024/month=03/store=S1") == march
    # Later loads leave the withdrawn files out.
    ingest_sales_lake(spark, landing, root)
    assert lines(spark, root) == expected


def test_missing_bills(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.plans.coverage._BLOCK", 7)
    rng = random.Random(3)
    day = lambda d: dt.date(2024, 1, d)
    bills = [(rng.choice(["S1", "S2"]), rng.choice(["", "A-", "A1-"]), rng.randrange(60), rng.randrange(1, 28)) for _ in range(90)]
    files = defaultdict(lambda: [STANDARD_HEADER, LINE("A-", 1, 1), LINE("", 1, 1), LINE("1" * 19, 1, 1)])
    seen = defaultdict(lambda: defaultdict(list))
    for store, series, number, d in bills:
        files[f"SALES_{store}_202401{d:02}_T1.csv"].append(LINE(f"{series}{number:0{rng.randrange(1, 5)}}", 1, 1))
        seen[store, series][number].append(day(d))
    rejected = [("S1", 4), ("S1", 4), ("S1", 20), ("S2", 11)]
    bad = {f"SALES_{s}_202401{d:02}_T{i + 5}.csv": ["bill_no"] for i, (s, d) in enumerate(rejected)}
    expected = set()
    for (store, series), numbers in seen.items():
        for low, high in zip(sorted(numbers), sorted(numbers)[1:]):
            if high - low > 1:
                before, after = max(numbers[low]), min(numbers[high])
                n = sum(s == store and before <= day(d) <= after for s, d in rejected)
                expected.add((store, series, low + 1, high - 1, high - low - 1, before, after, n))
    found = missing_bills(make_landing(spark, {**files, **bad}, empty=["SALES_S1_2024015_T1.csv"])).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
