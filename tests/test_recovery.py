"""Merges that empty a partition, interrupted loads and long quoted fields."""

import pytest

from helpers import SEMICOLON_HEADER, STANDARD_HEADER, make_landing
from tillhouse.operators.normalize import LoadPlan
from tillhouse.operators.dedup import resend_file_diff
from tillhouse.plans import audit, ingest, lake
from tillhouse.schema import LAKE_COLUMNS
from tillhouse.session import new_work_path
from tillhouse.sources.landing import Landing


def line(bill, day, qty="1"):
    return f"{bill},1,P7,{qty},5.00,SALE,{day} 10:00:00"


def both(a: Landing, b: Landing) -> Landing:
    return Landing(a.files.unionByName(b.files), a.lines.unionByName(b.lines), a.records.unionByName(b.records))


@pytest.mark.parametrize(
    ("old", "new"),
    [
        # The new file sorts first, so the key moves to January and March keeps no line.
        ({"SALES_S01_20240305_T0001.csv": ["B1", "2024-03-05"]}, {"SALES_S01_20240105_T0001.csv": ["B1", "2024-01-05"]}),
        # A file name without a store.
        ({"SALES__20240201_T0001.csv": ["B1", "2024-02-01"]}, {"SALES__20240201_T0002.csv": ["B2", "2024-02-01"]}),
        ({"SALES__20240305_T0001.csv": ["B1", "2024-03-05"]}, {"SALES__20240105_T0001.csv": ["B1", "2024-01-05"]}),
    ],
)
def test_merge_equals_full_load(spark, old, new):
    early, late = (make_landing(spark, csv={f: [STANDARD_HEADER, line(*row)] for f, row in files.items()}) for files in (old, new))
    root = new_work_path(spark, "lake-test")
    ingest.ingest_sales_lake(spark, early, root)
    ingest.merge_new_drops(spark, late, root)
    merged = [tuple(r) for r in lake.read_lake(spark, root).select(*LAKE_COLUMNS).collect()]
    full = [tuple(r) for r in ingest.lake_lines(LoadPlan(both(early, late))).select(*LAKE_COLUMNS).collect()]
    assert sorted(merged) == sorted(full)


def test_a_stopped_load_can_be_run_again(spark, monkeypatch):
    landing = make_landing(spark, csv={"SALES_S01_20240305_T0001.csv": [STANDARD_HEADER, line("B1", "2024-03-05")]})
    root = new_work_path(spark, "lake-test")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "read_lake", stop)  # the data is written, the quarantine list isn't
        ingest.ingest_sales_lake(spark, landing, root)
    again = ingest.ingest_sales_lake(spark, landing, root).summary.first()
    assert again == ingest.ingest_sales_lake(spark, landing, root).summary.first()
    assert again.rows_after == 1


def test_long_quoted_fields(spark):
    note = '"' + 'long, note; with ""quotes"" ' * 4000 + '"'
    comma = [STANDARD_HEADER + ",note", line("B1", "2024-03-05") + "," + note]
    semicolon = [SEMICOLON_HEADER + ";note", "B2;1;P7;1;5.00;SALE;05-03-2024 10:00:00;" + note]
    landing = make_landing(spark, csv={"SALES_S01_20240305_T0001.csv": comma, "SALES_S02_20240305_T0001.csv": semicolon})
    assert sorted(r.bill_no for r in ingest.lake_lines(LoadPlan(landing)).collect()) == ["B1", "B2"]
    assert audit.file_audit(landing).count() == 2


def test_resent_file_without_lines(spark):
    rows = {"SALES_S01_20240305_T0001.csv": [line("B1", "2024-03-05")], "SALES_S01_20240305_T0001_V2.csv": []}
    rows |= {"SALES_S02_20240305_T0001.csv": [], "SALES_S02_20240305_T0001_V2.csv": []}
    plan = LoadPlan(make_landing(spark, csv={f: [STANDARD_HEADER, *lines] for f, lines in rows.items()}))
    found = {r.resend_file[6:9]: (r.same, r.changed, r.added, r.missing) for r in resend_file_diff(plan.union(), plan.accepted()).collect()}
    assert found == {"S01": (0, 0, 0, 1), "S02": (0, 0, 0, 0)}
