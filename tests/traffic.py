"""Measure the rows a query scans, shuffles and broadcasts using metrics from its executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""
    return _sum_plan_metric(df, {"ShuffleExchangeExec"}, "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows scanned from files and caches."""
    return _sum_plan_metric(
        df, {"FileSourceScanExec", "InMemoryTableScanExec"}, "numOutputRows"
    )


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows the driver collected for broadcasts."""
    return _sum_plan_metric(df, {"BroadcastExchangeExec"}, "numOutputRows")


def _sum_plan_metric(df: DataFrame, node_types: set[str], metric: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_type in node_types else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
