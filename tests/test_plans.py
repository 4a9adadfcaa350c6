"""Physical plan shapes: no Python evaluation, few shuffles, pruned scans."""

from msgwindows.plans import jobs
from msgwindows.plans import queries as q
from msgwindows.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_a_counts_plan(spark, sf001):
    counts = jobs.windowed_counts_frame(read_table(spark, sf001, "event_messages"), q._schema(spark, sf001))
    plan = plan_of(counts)
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("received_at", "ordering_key", "attributes", "delivery_attempt"):
        assert unused not in scan


def test_job_b_batch_lines_plan(spark, sf001):
    lines = jobs.message_log_frame(read_table(spark, sf001, "text_messages"))
    plan = plan_of(lines)
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("Exchange") == 1
    assert "SortAggregate" not in plan


def test_payload_parsed_once(spark, sf001):
    rows = jobs.typed_events(read_table(spark, sf001, "event_messages"), q._schema(spark, sf001)).rows
    plan = plan_of(rows)
    assert plan.count("parseJson") == 1
