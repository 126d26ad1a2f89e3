"""A random forest over many rows, grown with one scan and one shuffle of sums per tree level.

Rows that agree in their feature bins, label and weight are counted as one cell. A tree's bootstrap
takes each row Poisson(1) times, and so a cell of n rows Poisson(n) times: counting loses nothing.
The draws are made again from the seed in every scan, so nothing is kept per row and tree. Of two
sibling nodes a scan adds up only the lighter; the other has what is left of their parent's sums.

Cells that agree in the bins of all features but one, the ``free`` feature, lie together as a run.
A run finds its nodes as one, and enters the other features' histograms as one sum. More rows mostly
make the runs longer, so that part of the work hardly grows.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize, temporary_tables

# Tasks get this module's code with their work, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_CELLS_PER_TASK = 1_800_000
# Tasks come in dozens, which most numbers of cores share evenly.
_TASK_STEP = 12
# So many cells, with what is computed from them, stay in a core's cache.
_CHUNK_SIZE = 65_536
# A task looks for rows with the same bins among about so many at a time.
_SCORING_BATCH_ROWS = 250_000
# Runs that are shorter than this on average cost more than they save.
_MIN_MEAN_RUN_LENGTH = 4
# The free feature is chosen on about so many cells.
_PROBE_SAMPLE_CELLS = 100_000
# The draws for cells of up to so many rows are looked up, which is far faster than making them.
_POISSON_TABLE_LIMIT = 8
_NO_SPLIT = np.iinfo(np.int32).max
# In place of a task's number, this marks the sums of the level before.
_PARENT_TASK_ID = -1

_HISTOGRAM_SCHEMA = "tree long, task long, places binary, sums binary"
_SPLIT_COLUMNS = ("mean", "nodes", "feature", "cut", "child_mean", "lighter")


class Tree(NamedTuple):
    """Nodes in order of level, the deepest level from ``first_deepest`` on.

    A row goes to node ``left`` if its bin of ``feature`` is at most ``cut``, and else to the node
    after that. A leaf leads to itself. ``lighter`` names one of each two siblings in the deepest
    level, by its place in that level.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    mean: np.ndarray
    lighter: np.ndarray
    depth: int = 0
    first_deepest: int = 0

    def leaves(self, bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The leaf of each row, given where its features start in the flat array ``bins``."""
        node = np.zeros(1 if self.depth else len(starts), np.intp)
        for _ in range(self.depth):
            right = _take_unchecked(
                bins, starts + _take_unchecked(self.feature, node)
            ) > _take_unchecked(self.cut, node)
            node = _take_unchecked(self.left, node) + right
        return node

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level, the places in it of the nodes that split, their features and cuts."""
        nodes = np.zeros(1, np.intp)
        for _ in range(self.depth):
            inner = np.flatnonzero(self.left[nodes] != nodes)
            parents = nodes[inner]
            yield inner, self.feature[parents], self.cut[parents]
            nodes = np.add.outer(self.left[parents], [0, 1]).ravel()


@dataclass(frozen=True)
class HistogramForest:
    """Fitted trees, and each feature's thresholds between its bins."""

    thresholds: Sequence[np.ndarray]
    trees: Sequence[Tree]

    def prediction(self, features: Sequence[str]) -> Column:
        """The mean of the trees' predictions. Rows with the same bins pass the trees as one."""

        @pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            binned = (
                np.column_stack(_bins(self.thresholds, own.to_numpy().T))
                for own in batches
            )
            for bins in _rebatch_arrays(binned, _SCORING_BATCH_ROWS):
                kinds, kind = _distinct_rows(bins)
                pieces = np.array_split(kinds, math.ceil(kinds.size / _CHUNK_SIZE))
                yield pd.Series(np.concatenate([*map(self._means, pieces)])[kind])

        return predict(struct(*(col(feature).cast("double") for feature in features)))

    def _means(self, rows: np.ndarray) -> np.ndarray:
        bins = rows.ravel()
        starts = np.arange(0, rows.size, rows.shape[1])
        total = sum(
            _take_unchecked(tree.mean, tree.leaves(bins, starts)) for tree in self.trees
        )
        return total / len(self.trees)


def compute_quantile_thresholds(values: Sequence[float], max_bins: int) -> np.ndarray:
    """Midpoints that give each value its own bin or, if there are too many, bins of like size."""
    distinct, counts = np.unique(np.asarray(values, float), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    ranks = np.arange(1, max_bins) * len(values) / max_bins
    nearest = np.interp(ranks, np.cumsum(counts[:-1]), np.arange(len(midpoints)))
    return midpoints[np.unique(nearest.round().astype(int))]


def fit_histogram_forest(
    examples: DataFrame,
    thresholds: Sequence[np.ndarray],
    trees: int,
    max_depth: int,
    features_per_split: int,
    seed: int,
) -> HistogramForest:
    """Grow regression trees on all ``examples``: a column per feature, then label and weight."""
    forest = [Tree(*_new_leaves(0, np.zeros(1)), lighter=np.zeros(1, np.intp))] * trees
    eligible = features_per_split if max_depth else 0
    level = None
    with temporary_tables(examples.sparkSession):
        chunks, plan = _distribute_chunks(examples, thresholds)
        chunks.persist()
        try:
            for depth in range(max(max_depth, 1)):
                growing = {
                    at: tree for at, tree in enumerate(forest) if tree.depth == depth
                }
                if not growing:
                    break
                last = depth + 1 >= max_depth
                level = _compute_level_splits(
                    chunks, plan, level, growing, eligible, seed, last
                )
                for splits in level.select("tree", *_SPLIT_COLUMNS).collect():
                    forest[splits["tree"]] = _grow_tree(forest[splits["tree"]], splits)
        finally:
            chunks.unpersist()
    return HistogramForest(thresholds, forest)


class _ScanPlan(NamedTuple):
    """Each feature's number of ``cuts``, the ``free`` feature, and how a scan is shared out.

    A task adds up one of the ``blocks`` of cells for one of the ``groves`` of trees. Every block
    sends a histogram per tree, so where few blocks hold the cells, the tasks share out the trees.
    """

    cuts: Sequence[int]
    free: int
    blocks: int
    groves: int

    @property
    def tasks(self) -> int:
        return self.blocks * self.groves

    @property
    def width(self) -> int:
        return max(self.cuts) + 1

    @property
    def types(self) -> dict[str, np.dtype]:
        """The columns of the cells, as a chunk stores them."""
        bins = dict.fromkeys(
            _bin_column_names(self.cuts), np.min_scalar_type(max(self.cuts))
        )
        return {**bins, "label": np.float64, "weight": np.float64, "count": np.int64}


class _BinPacker:
    """A row's bins side by side in 64-bit words, which group and shuffle faster than columns."""

    def __init__(self, cuts: Sequence[int]):
        bits = max(1, *cuts).bit_length()
        places = (divmod(at, 63 // bits) for at in range(len(cuts)))
        self._places = [(f"word_{word}", place * bits) for word, place in places]
        self._mask = (1 << bits) - 1
        self.names = list(dict(self._places))

    def joined(self, bins: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The words that hold the given bins of each feature."""
        words = dict.fromkeys(self.names, 0)
        for (word, shift), own in zip(self._places, bins):
            words[word] |= own.astype(np.int64) << shift
        return list(words.values())

    def bins(self, table: pa.Table) -> Iterator[np.ndarray]:
        """Each feature's bins, from a table with the words."""
        return (
            (table[word].to_numpy() >> shift) & self._mask
            for word, shift in self._places
        )

    def columns(self) -> list[Column]:
        """:meth:`bins` for a frame."""
        shifted = (shiftright(word, shift) for word, shift in self._places)
        return [word.bitwiseAND(self._mask).cast("int") for word in shifted]


def _distribute_chunks(
    examples: DataFrame, thresholds: Sequence[np.ndarray]
) -> tuple[DataFrame, _ScanPlan]:
    """The cells in chunks, each in the tasks that scan it.

    Draws are seeded per chunk, so the chunks depend on the content of the table alone.
    """
    with temporary_tables(examples.sparkSession) as keep:
        packed, plan = _pack_chunks(
            _aggregate_binned_cells(examples, thresholds), [*map(len, thresholds)]
        )
        chunks = keep(packed)
    grove = explode(sequence(lit(0), lit(plan.groves - 1)))
    task = col("part") % plan.blocks * plan.groves + col("grove")
    dealt = chunks.withColumn("grove", grove).repartitionById(
        plan.tasks, task.cast("int")
    )
    return dealt, plan


def _aggregate_binned_cells(
    examples: DataFrame, thresholds: Sequence[np.ndarray]
) -> DataFrame:
    words = _BinPacker([*map(len, thresholds)])
    names = [*words.names, "label", "weight"]

    def binned(batches: Batches) -> Batches:
        for batch in batches:
            *features, label, weight = batch.columns
            joined = words.joined(_bins(thresholds, features))
            yield pa.record_batch([*joined, label, weight], names)

    given = [*_bin_column_names(thresholds), "label", "weight"]
    numbers = examples.toDF(*given).select(
        *(col(name).cast("double") for name in given)
    )
    layout = ", ".join(
        f"{name} {'long' if name in words.names else 'double'}" for name in names
    )
    return materialize(numbers.mapInArrow(binned, layout).groupBy(names).count())


def _pack_chunks(cells: DataFrame, cuts: Sequence[int]) -> tuple[DataFrame, _ScanPlan]:
    """A row for each chunk of the cells, which are sorted into runs."""
    count = cells.count()
    bins = _bin_column_names(cuts)
    words = _BinPacker(cuts)
    bin_of = dict(zip(bins, words.columns()))
    others = cells.drop(*words.names).columns
    draw = xxhash64(*bin_of.values(), *others)
    probed = cells.where(pmod(draw, lit(max(count, 1))) < _PROBE_SAMPLE_CELLS)
    free, longest_share = _choose_free_feature(
        probed.withColumns(bin_of).select(bins).toArrow()
    )
    needed = max(1, math.ceil(count / _CELLS_PER_TASK))
    tasks = _TASK_STEP * math.ceil(needed / _TASK_STEP)
    groves = max(1, _TASK_STEP // needed)
    plan = _ScanPlan(cuts, free, tasks // groves, groves)
    shared = [name for name in bins if name != bins[free]]

    def pack(batches: Batches) -> Batches:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        part = TaskContext.get().partitionId()
        arrays = chain(words.bins(table), (table[name].to_numpy() for name in others))
        columns = {
            name: own.astype(to) for own, (name, to) in zip(arrays, plan.types.items())
        }
        order = np.lexsort(
            [columns[name] for name in ("weight", "label", bins[free], *shared)]
        )
        for start in range(0, len(order), _CHUNK_SIZE):
            own = order[start : start + _CHUNK_SIZE]
            chunk = {name: [values[own].tobytes()] for name, values in columns.items()}
            yield pa.record_batch({"part": [part], "start": [start], **chunk})

    # A run stays in one task, unless some run would make up more than a quarter of a task's share.
    piece = pmod(draw, lit(math.ceil(4 * tasks * longest_share)))
    layout = ", ".join(
        ["part long, start long", *(f"{name} binary" for name in plan.types)]
    )
    by_run = cells.repartition(tasks, *(bin_of[name] for name in shared), piece)
    return by_run.mapInArrow(pack, layout), plan


def _choose_free_feature(bins: pa.Table) -> tuple[int, float]:
    """The feature that leaves the fewest runs, and the share of the cells in the longest one."""
    if bins.num_columns == 1 or not len(bins):
        return 0, 1.0
    others = (bins.drop_columns(name).column_names for name in bins.column_names)
    runs = [
        bins.group_by(names).aggregate([([], "count_all")])["count_all"]
        for names in others
    ]
    free = min(range(len(runs)), key=lambda at: len(runs[at]))
    return free, runs[free].to_numpy().max() / len(bins)


def _compute_level_splits(
    chunks: DataFrame,
    plan: _ScanPlan,
    previous: DataFrame | None,
    growing: Mapping[int, Tree],
    eligible: int,
    seed: int,
    last: bool,
) -> DataFrame:
    """Store a row per growing tree: the best splits of its deepest nodes, and those nodes' sums."""
    arrays = {number: tuple(tree) for number, tree in growing.items()}
    shared = chunks.sparkSession.sparkContext.broadcast(arrays)

    def add_up(batches: Batches) -> Batches:
        poisson = _build_poisson_table()
        own = {}
        grove = None
        for row in _rows(batches):
            own[row["part"], row["start"]], grove = (
                _unpack_chunk(row, plan, poisson),
                row["grove"],
            )
        for number, tree in shared.value.items():
            if number % plan.groves == grove:
                sums = _build_histogram(
                    Tree(*tree), own, plan, [seed % 2**64, 0, number]
                )
                yield _to_record_batch(number, TaskContext.get().partitionId(), sums)

    def choose(batches: Batches) -> Batches:
        for number, own_parts in groupby(_rows(batches), itemgetter("tree")):
            tree = Tree(*shared.value[number])
            sums = _merge_histograms(tree, own_parts, plan.cuts)
            random = np.random.default_rng([seed % 2**64, 1, number, tree.depth])
            splits = _find_best_splits(sums, eligible, random)
            yield _to_record_batch(
                number,
                _PARENT_TASK_ID,
                sums[:, [] if last else splits["nodes"]],
                **splits,
            )

    try:
        sums = chunks.mapInArrow(add_up, _HISTOGRAM_SCHEMA)
        if previous is not None:
            sums = sums.union(previous.select(sums.columns))
        by_tree = sums.repartition(plan.tasks, "tree").sortWithinPartitions(
            "tree", "task"
        )
        layout = ", ".join(
            [_HISTOGRAM_SCHEMA, *(f"{name} binary" for name in _SPLIT_COLUMNS)]
        )
        return materialize(by_tree.mapInArrow(choose, layout))
    finally:
        shared.destroy()


class _NodePaths:
    """The ways to a tree's lighter deepest nodes, and the bins of the free feature in each."""

    def __init__(self, tree: Tree, plan: _ScanPlan):
        self.steps = []
        self.wanted = tree.lighter
        first_cut = np.cumsum([0, *plan.cuts])
        low, high = np.array([0]), np.array([plan.width])
        for inner, feature, cut in tree.levels():
            self.steps.append((inner, first_cut[feature] + cut))
            low = low[inner].repeat(2)
            high = high[inner].repeat(2)
            left = 2 * np.flatnonzero(feature == plan.free)
            high[left] = low[left + 1] = np.clip(
                cut[left // 2] + 1, low[left], high[left]
            )
        self.low, self.high = low[self.wanted], high[self.wanted]
        self.narrowed = self.high - self.low < plan.width


class _BootstrapSampler:
    """Draws the cells of a chunk, from one random number for each."""

    def __init__(
        self,
        label: np.ndarray,
        weight: np.ndarray,
        rows: np.ndarray,
        poisson: np.ndarray,
    ):
        # The weight and the weighted label as one complex number, to add both in one step.
        self._terms = weight * (1 + 1j * label)
        self._large = np.flatnonzero(rows > _POISSON_TABLE_LIMIT)
        self._large_rows = rows[self._large]
        tabulated = np.where(rows > _POISSON_TABLE_LIMIT, 0, rows).astype(np.int32)
        self._poisson = poisson.ravel()
        self._line = tabulated << 16
        zeros = np.count_nonzero(poisson == 0, axis=1)
        self.drawn_from = np.where(tabulated, zeros[tabulated], 0).astype(np.uint16)

    def numbers(self, random: np.random.Generator) -> np.ndarray:
        size = len(self._terms)
        return random.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[:size]

    def terms(
        self, cell: np.ndarray | None, numbers: np.ndarray, random: np.random.Generator
    ) -> np.ndarray:
        """The term of each ``cell``, or else of all cells, times how often it is drawn."""

        def own(values: np.ndarray) -> np.ndarray:
            return values if cell is None else _take_unchecked(values, cell)

        times = _take_unchecked(self._poisson, own(self._line + numbers))
        if len(self._large):
            of_large = np.zeros(len(numbers))
            of_large[self._large] = random.poisson(self._large_rows)
            times = times + own(of_large)
        terms = own(self._terms)
        return np.multiply(terms, times, out=None if cell is None else terms)


class _CellChunk:
    """A chunk, cell by cell. Sets of cells are packed bits, so that a split is a bitwise and."""

    def __init__(
        self, bins: Sequence[np.ndarray], bootstrap: _BootstrapSampler, plan: _ScanPlan
    ):
        self._bins = bins
        self._bootstrap = bootstrap
        self._above = _above(bins, plan.cuts)

    def add_to(
        self, sums: np.ndarray, paths: _NodePaths, random: np.random.Generator
    ) -> None:
        """Add the part of a bootstrap that ``paths`` lead to their nodes."""
        numbers = self._bootstrap.numbers(random)
        members = np.packbits(numbers >= self._bootstrap.drawn_from)[None]
        for inner, tests in paths.steps:
            parents = members[inner]
            members = np.empty((2 * len(inner), parents.shape[1]), np.uint8)
            np.bitwise_and(parents, self._above[tests], out=members[1::2])
            np.bitwise_xor(parents, members[1::2], out=members[::2])
        node, cell = _set_bit_indices(members[paths.wanted])
        terms = self._bootstrap.terms(cell, numbers, random)
        node_start = node * sums.shape[2]
        for of_feature, bins in zip(sums, self._bins):
            np.add.at(
                of_feature.ravel(), node_start + _take_unchecked(bins, cell), terms
            )


class _RunLengthChunk:
    """A chunk, run by run. A split on the free feature may send a run both ways."""

    def __init__(
        self,
        bins: Sequence[np.ndarray],
        bootstrap: _BootstrapSampler,
        plan: _ScanPlan,
        opens: np.ndarray,
    ):
        self._bootstrap = bootstrap
        self._free = plan.free
        self._free_bins = bins[plan.free]
        self._start = np.flatnonzero(opens)
        self._stop = np.append(self._start[1:], len(opens))
        self._order = (np.cumsum(opens) - 1) * plan.width + self._free_bins
        self._bins = [column[self._start] for column in bins]
        self._all = np.packbits(np.ones(len(self._start), bool))[None]
        self._left = ~_above(self._bins, plan.cuts)
        self._right = _above([column[self._stop - 1] for column in bins], plan.cuts)

    def add_to(
        self, sums: np.ndarray, paths: _NodePaths, random: np.random.Generator
    ) -> None:
        """Add the same as :class:`_Cells` would."""
        node, run, start, size = self._stretches(paths, sums.shape[2])
        first = size.cumsum() - size
        node_start = node * sums.shape[2]
        if paths.steps:
            cell = (start - first).repeat(size)
            cell += np.arange(len(cell))
            places = node_start.repeat(size)
            places += _take_unchecked(self._free_bins, cell)
        else:
            # The root holds all cells, in the order in which they lie.
            cell = None
            places = self._free_bins.astype(np.intp)
        terms = self._bootstrap.terms(cell, self._bootstrap.numbers(random), random)
        np.add.at(sums[self._free].ravel(), places, terms)
        totals = np.add.reduceat(terms, first)
        for feature, bins in enumerate(self._bins):
            if feature != self._free:
                np.add.at(
                    sums[feature].ravel(),
                    node_start + _take_unchecked(bins, run),
                    totals,
                )

    def _stretches(self, paths: _NodePaths, width: int) -> list[np.ndarray]:
        """Node, run, first cell and number of cells, wherever a node holds cells of a run."""
        members = self._all
        for inner, tests in paths.steps:
            parents = members[inner]
            members = np.empty((2 * len(inner), parents.shape[1]), np.uint8)
            np.bitwise_and(parents, self._left[tests], out=members[::2])
            np.bitwise_and(parents, self._right[tests], out=members[1::2])
        node, run = _set_bit_indices(members[paths.wanted])
        start = _take_unchecked(self._start, run)
        stop = _take_unchecked(self._stop, run)
        cut = np.flatnonzero(_take_unchecked(paths.narrowed, node))
        for end, limit in ((start, paths.low), (stop, paths.high)):
            end[cut] = self._order.searchsorted(run[cut] * width + limit[node[cut]])
        filled = stop > start
        return [values[filled] for values in (node, run, start, stop - start)]


def _unpack_chunk(
    chunk: Mapping, plan: _ScanPlan, poisson: np.ndarray
) -> _CellChunk | _RunLengthChunk:
    *bins, label, weight, rows = (
        np.frombuffer(chunk[name], to) for name, to in plan.types.items()
    )
    bootstrap = _BootstrapSampler(label, weight, rows, poisson)
    opens = np.arange(len(rows)) == 0
    for column in bins[: plan.free] + bins[plan.free + 1 :]:
        opens[1:] |= column[1:] != column[:-1]
    if len(rows) < _MIN_MEAN_RUN_LENGTH * np.count_nonzero(opens):
        return _CellChunk(bins, bootstrap, plan)
    return _RunLengthChunk(bins, bootstrap, plan, opens)


def _above(bins: Sequence[np.ndarray], cuts: Sequence[int]) -> np.ndarray:
    """For each cut of each feature, packed bits that tell which of the bins lie above it."""
    bits = (
        own > np.arange(count, dtype=own.dtype)[:, None]
        for own, count in zip(bins, cuts)
    )
    return np.concatenate([np.packbits(of_feature, axis=1) for of_feature in bits])


def _build_poisson_table() -> np.ndarray:
    """For each small mean, the Poisson count that each 16-bit random number stands for."""
    shares = (np.arange(1 << 16) + 0.5) / (1 << 16)
    chances = [
        [
            mean**count / math.factorial(count) / math.exp(mean)
            for count in range(5 * _POISSON_TABLE_LIMIT)
        ]
        for mean in range(_POISSON_TABLE_LIMIT + 1)
    ]
    return np.array(
        [np.searchsorted(np.cumsum(line), shares) for line in chances], np.uint8
    )


def _set_bit_indices(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the column of each set bit, without unpacking the empty bytes."""
    filled = np.flatnonzero(packed > 0)
    bits = np.flatnonzero(np.unpackbits(_take_unchecked(packed, filled)).view(bool))
    places = _take_unchecked(filled << 3, bits >> 3) | (bits & 7)
    columns = 8 * packed.shape[1]
    row = places // columns
    return row, places - row * columns


def _empty_histogram(tree: Tree, cuts: Sequence[int]) -> np.ndarray:
    return np.zeros((len(cuts), len(tree.lighter), max(cuts) + 1), complex)


def _build_histogram(
    tree: Tree,
    chunks: Mapping[tuple, _CellChunk | _RunLengthChunk],
    plan: _ScanPlan,
    seed: Sequence[int],
) -> np.ndarray:
    """The sum of the terms in a tree's bootstrap, by feature, lighter deepest node and bin."""
    sums = _empty_histogram(tree, plan.cuts)
    paths = _NodePaths(tree, plan)
    for place in sorted(chunks):
        chunks[place].add_to(sums, paths, np.random.default_rng([*seed, *place]))
    return sums


def _to_record_batch(
    tree: int, task: int, sums: np.ndarray, **more: np.ndarray
) -> pa.RecordBatch:
    """One row with the occupied bins of a histogram, and any further arrays."""
    places = np.flatnonzero(sums.real > 0)
    arrays = {
        "places": places.astype(np.uint32),
        "sums": _take_unchecked(sums, places),
        **more,
    }
    columns = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.record_batch({"tree": [tree], "task": [task], **columns})


def _merge_histograms(
    tree: Tree, parts: Iterable[Mapping], cuts: Sequence[int]
) -> np.ndarray:
    """The histogram of all deepest nodes, from the tasks' records and that of the parents."""
    lighter = _empty_histogram(tree, cuts)
    parents = _empty_histogram(tree, cuts)
    for part in parts:
        total = (parents if part["task"] == _PARENT_TASK_ID else lighter).ravel()
        places = np.frombuffer(part["places"], np.uint32)
        np.add.at(total, places, np.frombuffer(part["sums"], complex))
    if not tree.depth:
        return lighter
    heavier = parents - lighter
    # Rounding must not leave a trace of weight in an empty bin.
    heavier[heavier.real <= 1e-12 * parents.real] = 0
    sums = heavier.repeat(2, axis=1)
    sums[:, tree.lighter] = lighter
    return sums


def _find_best_splits(
    sums: np.ndarray, eligible: int, random: np.random.Generator
) -> dict:
    """Each node's mean and, among ``eligible`` random features, the cut of least variance."""
    features, nodes, width = sums.shape
    left = sums.cumsum(axis=2)
    right = left[:, :, -1:] - left
    left_mean = _mean_from_sums(left)
    right_mean = _mean_from_sums(right)
    gain = left.real * right.real * (left_mean - right_mean) ** 2
    gain[random.random((features, nodes)).argsort(axis=0) >= eligible] = 0
    gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
    split = np.flatnonzero(gain.max(axis=1) > 0)
    feature, cut = np.divmod(gain.argmax(axis=1)[split], width)
    best = feature, split, cut
    return {
        "mean": left_mean[0, :, -1],
        "nodes": split,
        "feature": feature,
        "cut": cut,
        "child_mean": np.column_stack([left_mean[best], right_mean[best]]),
        "lighter": 2 * np.arange(len(split)) + (right[best].real < left[best].real),
    }


def _grow_tree(tree: Tree, splits: Mapping[str, bytes]) -> Tree:
    size = len(tree.mean)
    children = _new_leaves(size, np.frombuffer(splits["child_mean"]))
    feature, cut, left, mean = map(np.concatenate, zip(tree, children))
    mean[tree.first_deepest : size] = np.frombuffer(splits["mean"])
    nodes = tree.first_deepest + np.frombuffer(splits["nodes"], np.intp)
    if not len(nodes):
        return tree._replace(mean=mean)
    feature[nodes] = np.frombuffer(splits["feature"], np.intp)
    cut[nodes] = np.frombuffer(splits["cut"], np.intp)
    left[nodes] = size + 2 * np.arange(len(nodes))
    lighter = np.frombuffer(splits["lighter"], np.intp)
    return Tree(feature, cut, left, mean, lighter, tree.depth + 1, size)


def _new_leaves(first: int, mean: np.ndarray) -> tuple[np.ndarray, ...]:
    nodes = first + np.arange(len(mean))
    return np.zeros_like(nodes), np.full(len(nodes), _NO_SPLIT, np.int32), nodes, mean


def _rows(batches: Batches) -> Iterator[dict]:
    """One row at a time, as each may hold megabytes."""
    return (
        batch.slice(at, 1).to_pylist()[0]
        for batch in batches
        for at in range(len(batch))
    )


def _rebatch_arrays(arrays: Iterable[np.ndarray], rows: int) -> Iterator[np.ndarray]:
    """The arrays joined end to end into ones of at least so many ``rows``, and then the rest."""
    waiting, held = [], 0
    for array in arrays:
        waiting.append(array)
        held += len(array)
        if held >= rows:
            yield np.concatenate(waiting)
            waiting, held = [], 0
    if held:
        yield np.concatenate(waiting)


def _distinct_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and each row's place among them."""
    table = pd.DataFrame(bins)
    place = table.groupby(list(table), sort=False).ngroup().to_numpy()
    distinct = np.empty((place.max() + 1, bins.shape[1]), bins.dtype)
    distinct[place] = bins
    return distinct, place


def _bin_column_names(features: Sequence) -> list[str]:
    return [f"bin_{at}" for at in range(len(features))]


def _bins(thresholds: Sequence[np.ndarray], columns: Sequence) -> list[np.ndarray]:
    return [
        np.searchsorted(between, np.asarray(values)).astype(np.int32)
        for between, values in zip(thresholds, columns)
    ]


def _mean_from_sums(sums: np.ndarray) -> np.ndarray:
    return np.divide(
        sums.imag, sums.real, out=np.zeros(sums.shape), where=sums.real > 0
    )


def _take_unchecked(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """``values[indexes]`` for indexes known to be in range, which is faster without the check."""
    return values.take(indexes, mode="wrap")
