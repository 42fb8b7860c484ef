"""Helpers for inspecting Spark physical plans and execution metrics."""

import re
import uuid
from contextlib import contextmanager
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

_SCALING_RISK_PATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python UDF": r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsIn",
    "window without a partition key": r"Window \[.*\n(.*Sort \[.*\n)?.*Exchange SinglePartition",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_scaling_risks(plan):
    return [
        name
        for name, pattern in _SCALING_RISK_PATTERNS.items()
        if re.search(pattern, plan)
    ]


@contextmanager
def refusing_scale_hazards():
    """Fail any write inside the block whose physical plan contains a known scaling risk."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        risks = find_scaling_risks(get_physical_plan(df))
        assert not risks, f"{risks} in the plan for {df.columns}"
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


@contextmanager
def measuring(spark):
    """Collect shuffle metrics, join output row counts and each write's physical plan for jobs inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace(n_shuffled=0, plans=[])
    original_init = DataFrameWriter.__init__

    def init_with_plan_capture(writer, df):
        metrics.plans.append(get_physical_plan(df))
        original_init(writer, df)

    sc.setJobGroup(job_group, job_group)
    with patch.object(DataFrameWriter, "__init__", init_with_plan_capture):
        yield metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = list(map(store.lastStageAttempt, filter(tracker.getStageInfo, stages)))
    metrics.n_shuffled = sum(attempt.shuffleWriteRecords() for attempt in attempts)
    metrics.n_bytes_shuffled = sum(attempt.shuffleWriteBytes() for attempt in attempts)
    metrics.rows_per_task = max(
        (a.shuffleReadRecords() / max(a.numTasks(), 1) for a in attempts), default=0
    )
    metrics.join_sizes = _get_join_sizes(spark, job_group)


def _get_join_sizes(spark, description):
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution in as_java(store.executionsList()):
        if execution.description() == description:
            pairs = as_java(store.executionMetrics(execution.executionId()).toList())
            metric_values = {pair._1(): pair._2() for pair in pairs}
            for node in as_java(store.planGraph(execution.executionId()).allNodes()):
                for metric in as_java(node.metrics()) if "Join" in node.name() else []:
                    if metric.name() == "number of output rows":
                        yield int(
                            metric_values.get(metric.accumulatorId(), "0").replace(
                                ",", ""
                            )
                        )
