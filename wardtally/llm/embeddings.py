"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.common import connected_components, merge_labels, stored, whole_groups

# Vectors that one cell of a tree holds before spill.
CELL = 4000
# Vectors of one cell and label that a task compares; larger groups are dealt out in pairs of parts.
GROUP_ROWS = 20_000
# Vectors compared at once with as many others.
BLOCK = 1000


def _margin(dims: int, cosine: float) -> float:
    """Distance from a split within which a vector also visits the other side.

    Unit vectors of this cosine lie at most sqrt(2 - 2 cosine) apart, of which
    a random direction shows 1 / sqrt(dims) on average.
    """
    return np.sqrt(2 * (1 - cosine) / dims)


def _direction(dims: int, *node: int) -> np.ndarray:
    vector = np.random.default_rng(node).normal(size=dims)
    return vector / np.linalg.norm(vector)


def plan_splits(units: np.ndarray, tree: int, depth: int, margin: float) -> dict[int, float]:
    """Median projection of a sample at each node of the tree; NaN where a split would part next to nothing.

    That is so for a dense group, most of which would visit both sides.
    """
    splits: dict[int, float] = {}
    todo = [(1, np.arange(len(units)))]
    while todo:
        node, rows = todo.pop()
        if node >> depth or len(rows) < 20:
            continue
        side = units[rows] @ _direction(units.shape[1], tree, node)
        side -= (middle := float(np.median(side)))
        parts = max((side < margin).mean(), (side > -margin).mean()) < 0.8
        splits[node] = middle if parts else np.nan
        if parts:
            todo += [(2 * node, rows[side < 0]), (2 * node + 1, rows[side >= 0])]
    return splits


def cells(units: np.ndarray, plans: list[dict[int, float]], depth: int, margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the vectors fall: row and cell of each visit, in order of rows, and each row's home cell in every tree.

    A cell's number modulo the number of trees is its tree.
    """
    homes = np.zeros((len(units), len(plans)), np.int64)
    rows_at, cells_at = [], []
    for tree, splits in enumerate(plans):
        todo = [(1, np.arange(len(units)), np.ones(len(units), bool))]
        while todo:
            node, rows, home = todo.pop()
            middle = splits.get(node, 0.0)
            if node >> depth or np.isnan(middle):
                cell = node * len(plans) + tree
                homes[rows[home], tree] = cell
                rows_at.append(rows)
                cells_at.append(np.full(len(rows), cell))
            elif len(rows):
                side = units[rows] @ _direction(units.shape[1], tree, node) - middle
                left, right = side < margin, side > -margin
                todo += [(2 * node, rows[left], (home & (side < 0))[left]), (2 * node + 1, rows[right], (home & (side >= 0))[right])]
    rows, at = np.concatenate(rows_at), np.concatenate(cells_at)
    order = np.argsort(rows, kind="stable")
    return rows[order], at[order], homes


def _visits(visited: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table of vectors by home cells, true where the vector visits the cell, and the table's column of each home."""
    known, column = np.unique(homes, return_inverse=True)
    row, cell = np.repeat(np.arange(len(visited)), [len(v) for v in visited]), np.concatenate(visited)
    at = np.minimum(np.searchsorted(known, cell), len(known) - 1)
    table = np.zeros((len(visited), len(known)), bool)
    table[row[known[at] == cell], at[known[at] == cell]] = True
    return table, column.reshape(homes.shape)


def cell_links(units: np.ndarray, homes: np.ndarray, visited: np.ndarray, part: np.ndarray, cell: int,
               cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with at least this cosine of which one is at home in the cell.

    Each pair is given in the first cell only in which this holds, so counts
    of pairs can be added up over all cells.  Where the rows are of two parts
    of a cell, only pairs across them are given.
    """
    tree = cell % homes.shape[1]
    home, first = homes[:, tree] == cell, part == part.min()
    if first.all():
        sides = [(home, home), (home, ~home)]
    else:
        sides = [(home & first, ~first), (home & ~first, first & ~home)]
    for left, right in sides:
        same, left, right = left is right, np.flatnonzero(left), np.flatnonzero(right)
        for i in range(0, len(left), BLOCK):
            for j in range(i if same else 0, len(right), BLOCK):
                x, y = left[i:i + BLOCK], right[j:j + BLOCK]
                near = units[x] @ units[y].T >= cosine
                a, b = np.nonzero(np.triu(near, 1) if same and i == j else near)
                if not len(a):
                    continue
                x_visits, y_home = _visits(visited[x], homes[y, :tree + 1])
                y_visits, x_home = _visits(visited[y], homes[x, :tree + 1])
                earlier = x_visits[a, y_home[b, tree]] & (homes[y, tree] < cell)[b]
                for t in range(tree):
                    earlier |= x_visits[a, y_home[b, t]] | y_visits[b, x_home[a, t]]
                yield x[a[~earlier]], y[b[~earlier]]


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98, trees: int = 4,
                           sample: int = 20_000) -> DataFrame:
    """Links and components of vectors of the same label with at least this cosine.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its
    own), one row per row given.  Rows without a label, and vectors that are
    null, empty, zero or hold a null or non-finite component, link with
    nothing.  Equal vectors of a label are one node of the forest.

    ``sample`` bounds the vectors (lowest hash of the id) from which the
    splits are placed; all vectors pass through all trees.  Each vector has one
    home in a tree and visits the cells beyond near splits; a pair is found
    unless neither visits the other's home in any tree.  Tasks return a count
    and one link per vector, not the pairs, so a dense group costs time, spread
    over tasks, but no memory.
    """
    value = F.col(vector_col)
    sound = (F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & value.isNotNull()
             & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
             & F.exists(value, lambda x: x != 0))
    source = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), value.alias("vector"),
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    nodes = stored(source.where("sound").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
                   "vectors")
    kind, label = nodes.schema["node"].dataType.simpleString(), nodes.schema["label"].dataType.simpleString()
    depth = max(0, int(np.ceil(np.log2(max(1, nodes.count()) / CELL))))
    drawn = nodes.select("node", "vector").orderBy(F.xxhash64("node"), "node").limit(sample).toPandas()["vector"]
    plans = {}
    for dims, group in drawn.groupby(drawn.map(len)):
        units = _units(group)
        plans[dims] = [plan_splits(units, tree, depth, _margin(dims, cosine)) for tree in range(trees)]

    def placed_rows(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            for dims, group in batch.groupby(batch["vector"].map(len)):
                yield dims, group, cells(_units(group["vector"]), plans.get(dims, [{}] * trees), depth, _margin(dims, cosine))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dims, group, (rows, at, _) in placed_rows(batches):
            found = pd.DataFrame({"cell": at, "label": group["label"].to_numpy()[rows]})
            yield found.groupby(["cell", "label"]).size().reset_index(name="held").assign(dims=dims)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dims, group, (rows, at, homes) in placed_rows(batches):
            visited = np.split(at, np.flatnonzero(np.diff(rows)) + 1)
            group = group.assign(dims=dims, homes=list(homes), visited=visited)
            yield group.iloc[rows].assign(cell=at)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "place", GROUP_ROWS):
            for (cell, *_), group in frame.groupby(["cell", "label", "dims", "low", "high"]):
                if len(group) < 2 or group["low"].iloc[0] < group["high"].iloc[0] and group["part"].nunique() < 2:
                    continue
                node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
                linked, lowest = np.zeros(len(group), np.int64), np.arange(len(group))
                for a, b in cell_links(_units(group["vector"]), np.stack(group["homes"].to_numpy()), group["visited"].to_numpy(),
                                       group["part"].to_numpy(), int(cell), cosine):
                    for one, other in ((a, b), (b, a)):
                        linked += np.bincount(one, copies[other], len(group)).astype(np.int64)
                    merge_labels(lowest, a, b)
                some = linked > 0
                yield pd.DataFrame({"a": node[some], "b": node[lowest[some]], "linked": linked[some]})

    vectors = nodes.select("node", "label", "copies", "vector")
    key = ["cell", "label", "dims"]
    crowded = stored(vectors.select("label", "vector").mapInPandas(tally, f"cell long, label {label}, held long, dims int")
                     .groupBy(key).agg(F.sum("held").alias("held")).where(F.col("held") > GROUP_ROWS)
                     .select(*key, F.ceil(F.col("held") * 2 / GROUP_ROWS).alias("parts")), "crowded_cells")
    dealt = vectors.mapInPandas(deal, f"node {kind}, label {label}, copies long, vector array<double>, dims int, "
                                      "homes array<long>, visited array<long>, cell long")
    parts = F.coalesce("parts", F.lit(1))
    dealt = (dealt.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64("node"), parts))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")).drop("parts")
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .withColumn("place", F.xxhash64(*key, "low", "high")))
    links = stored(dealt.repartition("place").sortWithinPartitions("place")
                   .mapInPandas(link, f"a {kind}, b {kind}, linked long"), "vector_links")

    counts = links.groupBy("a").agg(F.sum("linked").alias("linked"))
    groups = connected_components(links)
    placed = stored(nodes.join(counts, F.col("node") == F.col("a"), "left").drop("a").join(groups, "node", "left").select(
        F.col("label").alias("of"), F.col("vector").alias("same"), F.lit(True).alias("usable"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vector_groups")
    matched = source.join(placed, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("same"))
                          & (F.col("sound") == F.col("usable")), "left")
    component = F.coalesce("component_id", "id")
    return matched.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    values = np.stack(vectors.to_numpy()).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
