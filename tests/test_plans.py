"""Shapes of the physical plans that matter at scale."""

from helpers import STANDARD_HEADER, make_landing
from tillhouse import jobs
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans import ingest
from tillhouse.plans.lake import read_lake
from tillhouse.schema import PARTITION_COLUMNS
from tillhouse.sources.landing import Landing


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_combines_map_side_before_the_shuffle(spark, data_dir):
    plan = LoadPlan(Landing.read(spark, f"{data_dir}/sf0.001"))
    text = planned(keep_first(plan.union(distinct=False)))
    assert "partial_min" in text
    assert "Window" not in text


def test_per_file_tables_are_broadcast_to_the_lines(spark, data_dir):
    plan = LoadPlan(Landing.read(spark, f"{data_dir}/sf0.001"))
    text = planned(plan.union(distinct=False))
    assert "BroadcastHashJoin" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_reports_use_hash_joins_and_prune_the_lake(spark, data_dir):
    df = jobs.revenue_by_store_category(spark, f"{data_dir}/sf0.001")
    text = executed(df)
    assert "NestedLoop" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text
    assert "PartitionFilters" in text
    hist = executed(jobs.revenue_at_historical_price(spark, f"{data_dir}/sf0.001"))
    assert "NestedLoop" not in hist and "CartesianProduct" not in hist


def test_columns_are_pruned_at_the_scan(spark, data_dir):
    text = planned(jobs.monthly_net_revenue(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<business_date:date,qty:decimal(12,3),unit_price:decimal(18,2),line_type:string>" in text


def test_landed_text_is_parsed_once(spark, data_dir):
    """Results read the stored lines; nothing splits the text again."""
    plan = LoadPlan(Landing.read(spark, f"{data_dir}/sf0.001"))
    for df in (plan.union(), plan.rejected(), keep_first(plan.union(distinct=False))):
        text = planned(df)
        assert "regexp_extract_all" not in text and "drop_lines" not in text


def test_load_without_broadcasts(spark, data_dir):
    """Where the tables of files are too large to broadcast, shuffle joins give the same lines."""
    landing = Landing.read(spark, f"{data_dir}/sf0.001")
    expected = sorted(map(str, LoadPlan(landing).union().collect()))
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "-1")
        lines = LoadPlan(landing).union()
        assert "SortMergeJoin" in planned(lines)
        assert sorted(map(str, lines.collect())) == expected
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_partitions_changed_by_a_merge_are_sent_to_the_lake(spark, tmp_path):
    """The planner knows that they are few however many lines were merged, so that no lake line is shuffled to find theirs."""
    # The sales lines are made up for the test.
    lines = [f"B{n},1,P{n * 7919 % 9973},1,{n % 89}.25,SALE,2024-01-02 10:{n % 60:02d}:00" for n in range(5000)]
    root, name = str(tmp_path / "lake"), "spark.sql.autoBroadcastJoinThreshold"
    ingest.ingest_sales_lake(spark, make_landing(spark, csv={"SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, lines[0]]}), root)
    merged = ingest.merge_new_drops(spark, make_landing(spark, csv={"SALES_S01_20240102_T0001.csv": [STANDARD_HEADER, *lines]}), root)
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "5000")
        text = planned(read_lake(spark, root).join(merged.changed_partitions, PARTITION_COLUMNS, "left_semi"))
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
