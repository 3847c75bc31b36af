"""Helpers for reading shuffle and scan metrics from a query's executed plan."""

from typing import NamedTuple


class Shuffle(NamedTuple):
    """Metrics for one shuffle: ``keys`` is its partitioning and ``reads`` lists the paths scanned in its map stage."""

    keys: str
    reads: str
    rows: int
    size: int


def without_broadcasts(spark, **settings):
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone")
    )
    for name, value in ({"autoBroadcastJoinThreshold": -1} | settings).items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def _walk_plan(node, across_stages):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan(), across_stages)
    elif node_type.endswith("QueryStageExec"):
        if across_stages:
            yield from _walk_plan(node.plan(), across_stages)
    else:
        yield node_type, node
        children = node.children()
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index), across_stages)


def _find_nodes(root, target_type, across_stages=True):
    return [
        node
        for node_type, node in _walk_plan(root, across_stages)
        if node_type == target_type
    ]


def _get_metric(node, name):
    return node.metrics().apply(name).value()


def _get_scan_location(scan):
    return scan.relation().location().rootPaths().mkString(" ")


def get_shuffles(collected_df):
    """Return the shuffles of an already collected DataFrame. A reused exchange is listed once."""
    return [
        Shuffle(
            node.outputPartitioning().toString(),
            " ".join(
                map(
                    _get_scan_location,
                    _find_nodes(node, "FileSourceScanExec", across_stages=False),
                )
            ),
            _get_metric(node, "shuffleRecordsWritten"),
            _get_metric(node, "shuffleBytesWritten"),
        )
        for node in _find_nodes(
            collected_df._jdf.queryExecution().executedPlan(), "ShuffleExchangeExec"
        )
    ]


def _get_table_scans(collected_df, table):
    scans = _find_nodes(
        collected_df._jdf.queryExecution().executedPlan(), "FileSourceScanExec"
    )
    return [scan for scan in scans if f"/{table}.parquet" in _get_scan_location(scan)]


def count_files_read(collected_df, table):
    """Return the number of files read by each scan of ``table``, for an already collected DataFrame."""
    return [
        _get_metric(scan, "numFiles") for scan in _get_table_scans(collected_df, table)
    ]


def count_rows_read(collected_df, table):
    """Return the total rows read from ``table`` after data skipping, for an already collected DataFrame."""
    return sum(
        _get_metric(scan, "numOutputRows")
        for scan in _get_table_scans(collected_df, table)
    )
