"""Plan shape: batch jobs stay in the JVM and never sort raw fact rows in one partition."""

import re

import pytest

from aislekit.operators.lines import deal_lines, latest_versions
from aislekit.plans import  demand, quality

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_are_dealt_by_the_size_of_their_table(spark, scratch_dir):
    # Made-up till lines, each delivered twice with a new quantity, in one file and in many.
    rows = spark.range(200).selectExpr("id div 2 AS line_order_id", "CAST(id AS INT) AS quantity",
                                       "CAST(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS received_at")
    tasks = []
    for files in (1, 40):
        path = f"{scratch_dir}/{files}"
        rows.repartition(files).write.parquet(path)
        stored = spark.read.parquet(path)
        latest = latest_versions(deal_lines(stored, ["quantity"]), columns=["quantity"])
        assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert sorted(tuple(r) for r in latest.collect()) == [(i, 2 * i + 1) for i in range(100)]
        tasks.append(deal_lines(stored, ["quantity"]).rdd.getNumPartitions())
        assert tasks[-1] == 4 * stored.rdd.getNumPartitions()
    assert tasks[0] < tasks[1]
