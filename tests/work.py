"""Helpers for collecting shuffle, broadcast and aggregate row counts from executed plans."""

from collections import namedtuple

import pytest

from waypost.workspace import ScratchSpace

Step = namedtuple("Step", "name rows tasks")


def get_executed_plan_nodes(build_df):
    """Return plan node metrics for the result of ``build_df`` and any DataFrames it materializes."""
    nodes, original_store = [], ScratchSpace.store

    def record_metrics(df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        nodes.extend(_walk_plan(plan))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ScratchSpace,
            "store",
            lambda scratch, df: original_store(scratch, record_metrics(df)),
        )
        record_metrics(build_df())
    return nodes


def _walk_plan(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    elif name in ("Exchange", "BroadcastExchange", "HashAggregate"):
        metric = "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
        num_partitions = plan.outputPartitioning().numPartitions()
        yield Step(name, plan.metrics().apply(metric).value(), max(num_partitions, 1))
    children = plan.children()
    for index in range(children.size()):
        yield from _walk_plan(children.apply(index))
