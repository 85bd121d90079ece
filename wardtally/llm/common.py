"""Shared steps of the corpus operators: stored intermediates, grouped batches, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it as read back.

    Later steps then read finished files instead of repeating the work, also
    after an executor is lost.
    """
    path = work_path(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` so that no group is cut; each frame has about ``rows`` rows."""
    held: list[pd.DataFrame] = []
    count = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        cut = int(np.searchsorted(frame[key].to_numpy(), frame[key].iloc[-1]))
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held, count = [frame.iloc[cut:]], len(frame) - cut
    if held:
        yield pd.concat(held, ignore_index=True)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]``; ``labels`` keeps each row's smallest member."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while not np.array_equal(hop := labels[labels], labels):
            labels[:] = hop


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of ``links`` (columns ``a``, ``b``): ``node``, ``component``.

    Each round lets every node follow its neighbour of the lowest random
    priority and replaces the links by links between those neighbours, which
    removes a constant share of the nodes.  Only minima per node are grouped,
    so a node with very many links costs one partial row per task.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    both = links.union(links.select("b", "a"))
    nodes = None
    seed = 0
    while not links.isEmpty():
        order = F.xxhash64("y", F.lit(seed))
        step = stored(both.toDF("x", "y").union(both.select("a", "a")).groupBy("x")
                      .agg(F.min_by("y", F.struct(order, "y")).alias("to")), "steps")
        if nodes is None:
            nodes = step.toDF("node", "at")
        else:
            nodes = stored(nodes.join(step, F.col("at") == F.col("x"), "left")
                           .select("node", F.coalesce("to", "at").alias("at")), "nodes")
        links = stored(links.join(step.toDF("a", "p"), "a").join(step.toDF("b", "q"), "b")
                       .where("p <> q").select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
                       .distinct(), "links")
        both = links.union(links.select("b", "a"))
        seed += 1
    if nodes is None:
        return links.toDF("node", "component")
    lowest = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return stored(nodes.join(lowest, "at").select("node", "component"), "components")
