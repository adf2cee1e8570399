"""Find the main traffic flows by clustering where sessions enter and exit coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from skyledger.functions.geo import Receiver
from skyledger.models.clustering import with_cluster
from skyledger.operators.sessions import (
    SESSION_KEY,
    filter_identified_messages,
    sessionize,
)
from skyledger.scratch import materialize

ENDPOINT_COLUMNS = ("entry_x", "entry_y", "exit_x", "exit_y")


def get_entry_exit_points(messages: DataFrame, receiver: Receiver) -> DataFrame:
    """Return each session's first and last in-range position, in nautical miles from the receiver."""
    valid_position = when(
        receiver.could_hear("lat", "lon"), struct("parsed_time", "lat", "lon")
    )
    entry_xy, exit_xy = (
        receiver.to_plane(f"{name}.lat", f"{name}.lon") for name in ("entry", "exit")
    )
    return (
        sessionize(
            filter_identified_messages(messages),
            entry=(F.min, valid_position),
            exit=(F.max, valid_position),
        )
        .filter(col("entry.parsed_time") < col("exit.parsed_time"))
        .select(*SESSION_KEY, *entry_xy, *exit_xy)
        .toDF(*SESSION_KEY, *ENDPOINT_COLUMNS)
    )


def cluster_flows(
    messages: DataFrame, receiver: Receiver, num_flows: int = 12, num_runs: int = 2
) -> DataFrame:
    """Return each session's entry and exit points with a k-means `cluster` label."""
    return with_cluster(
        materialize(get_entry_exit_points(messages, receiver)),
        ENDPOINT_COLUMNS,
        num_flows,
        num_runs,
    )
