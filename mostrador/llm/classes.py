"""Duplicate clustering by connected components, within a task or across a DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.components import connected_components
from mostrador.operators.joins import join_group_aggregates
from mostrador.session import stage


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with `component_id`, its smallest reachable node."""
    labelled_df = stage(connected_components(edges_df))
    components_df = labelled_df.groupBy("component").agg(
        F.count("*").alias("n_rows"), F.min("node").alias("component_id")
    )
    return join_group_aggregates(
        labelled_df, components_df, "component", spread=["node"]
    ).select("node", "component_id")


def merge_components(labels: np.ndarray, node: int, neighbours: np.ndarray) -> None:
    """Merge the components of `neighbours` (indices or a mask) into that of `node`, in place."""
    neighbour_labels = labels[neighbours]
    if (neighbour_labels != labels[node]).any():
        labels[np.isin(labels, neighbour_labels)] = labels[node]
