"""Regression forests on tables of any size.

Features are cut into bins at their quantiles, and rows are stored as a few
bytes each.  All trees grow by one level in a pass: every task adds up weights
and labels of some trees over a share of the rows by node and bin, and the split
that lowers the variance most is chosen.  Sums of several shares first meet by
tree and node; they are large beside a small share, so shares hold millions of
rows and it is the trees that are dealt to many tasks.  What a task keeps in
memory depends on the size of the trees, not on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.session import store

#: Rows that are packed together at most, and that are worth sums of their own.
_PACK, _SHARE = 100_000, 4_000_000
#: Visits of a row by a tree that are worth a task of their own.
_VISITS = 15_000_000
#: Nodes whose sums travel together.
_NODES = 64
#: A cut that no bin lies above: the node is not split, and its rows go on to the left.
_NO_CUT = 255


class Forest:
    """Trees as arrays: the children of node i are 2i + 1 and 2i + 2, and all leaves are on the last level."""

    def __init__(self, features: Sequence[str], cuts: list[np.ndarray], num_trees: int, max_depth: int, seed: int, mean: float):
        self.features, self.cuts, self.seed, self.mean = list(features), cuts, seed, mean
        shape = num_trees, 2 ** (max_depth + 1) - 1
        self.feature, self.cut = np.zeros(shape, np.int64), np.full(shape, _NO_CUT, np.uint8)
        self.value, self.gain = np.zeros(shape), np.zeros(shape)

    def bins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Each row's bin in every feature."""
        return np.stack([np.searchsorted(c, v).astype(np.uint8) for c, v in zip(self.cuts, columns)], axis=1)

    def nodes(self, tree: int, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node of a level that each row comes to."""
        flat, begin = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
        node = np.zeros(len(bins), np.int64)
        for _ in range(depth):
            above = flat[begin + self.feature[tree][node]] > self.cut[tree][node]
            node = 2 * node + 1 + above
        return node

    def top(self, trees: range, depth: int) -> Forest:
        """Some trees above a level: all that it takes to find the level's nodes."""
        part = copy(self)
        part.feature, part.cut = (rules[trees.start : trees.stop, : 2**depth - 1] for rules in (self.feature, self.cut))
        part.value = part.gain = None
        return part

    def predict(self) -> Column:
        """Mean of the trees' values for the feature columns of a table."""
        depth = int(math.log2(self.feature.shape[1] + 1)) - 1

        def mean_value(*columns: pd.Series) -> pd.Series:
            bins = self.bins([c.to_numpy() for c in columns])
            total = sum(self.value[tree][self.nodes(tree, bins, depth)] for tree in range(len(self.value)))
            return pd.Series(self.mean + total / len(self.value))

        return F.pandas_udf(mean_value, "double")(*self.features)

    def importances(self) -> list[float]:
        """Each feature's share in what the splits of a tree gain, averaged over trees that have splits."""
        shares = np.stack([np.bincount(f, g, len(self.features)) for f, g in zip(self.feature, self.gain)])
        gained = shares.sum(axis=1) > 0
        return (shares[gained] / shares[gained].sum(axis=1, keepdims=True)).sum(axis=0).tolist()


def _times_drawn() -> np.ndarray:
    """How often a bootstrap sample holds a row, for 65,536 equally likely numbers."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    return np.searchsorted(upto, (np.arange(65_536) + 0.5) / 65_536).astype(float)


def _packed(rows: DataFrame, forest: Forest, label: str, tasks: int) -> DataFrame:
    """The rows in packs of bins and labels, which are taken relative to the mean."""

    def pack(batches) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        done, bins, labels = 0, [], []

        def packed() -> pa.RecordBatch:
            number = TaskContext.get().partitionId() << 32 | done
            values = [number], [np.concatenate(bins).tobytes()], [np.concatenate(labels).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["pack", "bins", "labels"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            bins.append(forest.bins(columns[:-1]))
            labels.append(columns[-1] - forest.mean)
            if sum(map(len, labels)) >= _PACK:
                yield packed()
                done, bins, labels = done + 1, [], []
        if sum(map(len, labels)):
            yield packed()

    columns = rows.select(*forest.features, F.col(label).cast("double")).coalesce(tasks)
    return store(columns.mapInArrow(pack, "pack bigint, bins binary, labels binary"), "packed-features").coalesce(tasks)


def _sums(forest: Forest, trees: range, depth: int, n_bins: int):
    """Task that adds up weights and weighted labels of its packs by tree, node of a level, feature and bin."""
    n_nodes, n_features = 2**depth, len(forest.features)
    forest = forest.top(trees, depth)

    def run(batches) -> Iterator[pa.RecordBatch]:
        drawn = _times_drawn()
        sums = np.zeros((len(trees), 2, n_features, n_nodes, n_bins))
        for batch in batches:
            for number, bins, labels in zip(*batch.columns):
                bins, labels = np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, n_features), np.frombuffer(labels.as_buffer())
                for i_tree, total in enumerate(sums):
                    # The same sample in every pass.
                    sample = np.random.default_rng([forest.seed, trees[i_tree], number.as_py()])
                    weights = drawn[sample.integers(0, 65_536, len(labels), np.uint16)]
                    held = np.flatnonzero(weights)
                    own, weights = bins[held], weights[held]
                    weighted = weights * labels[held]
                    first = (forest.nodes(i_tree, own, depth) - (n_nodes - 1)) * n_bins
                    for i in range(n_features):
                        place = first + own[:, i]
                        total[0, i] += np.bincount(place, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
                        total[1, i] += np.bincount(place, weighted, n_nodes * n_bins).reshape(n_nodes, n_bins)
        for tree, total in zip(trees, sums):
            starts = range(0, n_nodes, _NODES)
            parts = [total[:, :, at : at + _NODES].tobytes() for at in starts]
            yield pa.RecordBatch.from_arrays([pa.array([tree] * len(parts)), pa.array(starts), pa.array(parts)], names=["tree", "start", "sums"])

    return run


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """(feature, cut, gain, left mean, right mean) of each node, from sums by weight or label, feature, node and bin."""
    weight, label = np.cumsum(sums, axis=-1)
    n_nodes, below = weight.shape[1], weight.shape[2] - 1
    all_weight, all_label = weight[..., -1:], label[..., -1:]
    left, right = (weight[..., :-1], label[..., :-1]), (all_weight - weight[..., :-1], all_label - label[..., :-1])
    both = (left[0] > 0.5) & (right[0] > 0.5)
    explained = sum(s * s / np.maximum(w, 1) for w, s in (left, right))
    # What rounding alone can gain is no gain.
    gain = explained - all_label**2 / np.maximum(all_weight, 1)
    gain = np.where(both & (gain > 1e-10 * explained), gain, 0).transpose(1, 0, 2).reshape(n_nodes, -1)
    best = gain.argmax(axis=1)
    gain, node = gain[np.arange(n_nodes), best], np.arange(n_nodes)
    feature, cut = np.divmod(best, below)
    split = gain > 0
    mean = (all_label / np.maximum(all_weight, 1))[0, :, 0]
    means = [np.where(split, (s / np.maximum(w, 1))[feature, node, cut], mean) for w, s in (left, right)]
    return np.where(split, feature, 0), np.where(split, cut, _NO_CUT), gain, *means


def _choose(n_features: int, n_bins: int):
    """Task that joins the sums of each node and returns its best split."""
    names = "tree", "node", "feature", "cut", "gain", "left", "right"

    def run(batches) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for tree, start, sums in zip(*batch.columns):
                key, sums = (tree.as_py(), start.as_py()), np.frombuffer(sums.as_buffer())
                found[key] = found[key] + sums if key in found else sums.copy()
        for (tree, start), sums in found.items():
            chosen = best_splits(sums.reshape(2, n_features, -1, n_bins))
            nodes = np.arange(start, start + len(chosen[0]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.full(len(nodes), tree), nodes, *chosen)], names=names)

    return run


def _one_by_one(add, choose):
    """Task that has all rows of its trees, so that their sums go nowhere."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for sums in add(batches):
            yield from choose([sums])

    return run


def grow_forest(
    rows: DataFrame, features: Sequence[str], label: str, num_trees: int, max_depth: int, max_bins: int, seed: int, max_memory_mb: int
) -> Forest:
    """Grow trees on bootstrap samples of ``rows``, whose features and label are never null.

    Every feature is tried at every split, at up to ``max_bins`` - 1 quantiles
    (``max_bins`` is 255 at most).  A task's sums take up to ``max_memory_mb``;
    levels that need more are dealt to more tasks with fewer trees each.
    """
    if not 2 <= max_bins <= _NO_CUT:
        raise ValueError(f"max_bins must be from 2 to {_NO_CUT}")
    quantiles = [i / max_bins for i in range(1, max_bins)]
    cuts = [np.unique(c) for c in rows.approxQuantile(list(features), quantiles, 0.1 / max_bins)]
    mean, n_rows = rows.agg(F.avg(label), F.count(label)).first()
    forest = Forest(features, cuts, num_trees, max_depth, seed, mean or 0.0)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    # Shares of the rows times groups of trees keep all cores busy.
    groups = max(1, cores // (1 + n_rows // _SHARE))
    shares = cores // groups
    groups = min(groups, 1 + n_rows * num_trees // _VISITS)
    packs = _packed(rows, forest, label, shares)
    choose = _choose(len(features), max_bins)
    kinds = "tree bigint, node bigint, feature bigint, cut bigint, gain double, left double, right double"
    for depth in range(max_depth):
        tree_mb = 2**depth * 2 * len(features) * max_bins * 8 / 2**20
        some = max(1, min(math.ceil(num_trees / groups), int(max_memory_mb / tree_mb)))
        adders = [_sums(forest, range(at, min(at + some, num_trees)), depth, max_bins) for at in range(0, num_trees, some)]
        if shares == 1:
            # Jobs of their own: a union of single partitions would be one task.
            with ThreadPoolExecutor(groups) as pool:
                found = pool.map(lambda add: packs.mapInArrow(_one_by_one(add, choose), kinds).toArrow(), adders)
                chosen = pa.concat_tables(found)
        else:
            sums = reduce(DataFrame.union, [packs.mapInArrow(add, "tree bigint, start bigint, sums binary") for add in adders])
            dealt = sums.repartition(1 + int(num_trees * tree_mb * shares / 16), "tree", "start")
            chosen = dealt.mapInArrow(choose, kinds).toArrow()
        tree, node, feature, cut, gain, left, right = (c.to_numpy() for c in chosen.columns)
        node = node + 2**depth - 1
        forest.feature[tree, node], forest.cut[tree, node], forest.gain[tree, node] = feature, cut, gain
        forest.value[tree, 2 * node + 1], forest.value[tree, 2 * node + 2] = left, right
    return forest
