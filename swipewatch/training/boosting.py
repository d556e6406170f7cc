"""Gradient-boosted trees with L1 and L2 regularization, built sequentially with each split chosen over all rows.

Level-wise tree growth takes one pass over the data per level. To save passes, the rest of the tree is first
drafted from a small pilot sample, as in BOAT (Gehrke et al., 1999), and one full pass finds the exact best split of
every draft node. Where a candidate split is confirmed, its children's statistics are already available; subtrees
below a rejected one are retried in the next pass. A tree thus takes one pass if the sample contains all rows, a few if
it contains those with large gradients, and at worst one per level. The sample size never affects the resulting model.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.model.conversion import build_binning, from_bins, to_bins
from swipewatch.model.forest import MAX_DEPTH, NODE_DTYPE, SPLIT_FIELDS, Forest
from swipewatch.model.layout import fit_model_inputs
from swipewatch.model.saved import Model
from swipewatch.model.scoring import TreeScorer
from swipewatch.threads import MAX_THREADS, run_concurrently
from swipewatch.training.bins import bin_edges
from swipewatch.training.histograms import (
    Examples,
    Split,
    SplitSearch,
    TreeRows,
    splits_of,
)
from swipewatch.training.passes import (
    HELD_OUT,
    MIN_TASK_ROWS,
    BinnedRows,
    Draft,
    FitInput,
    Measured,
)
from swipewatch.training.settings import BoostingSettings

log = logging.getLogger(__name__)

# Maximum number of rows collected for pilot samples, divided among the models that are fitted together.
PILOT_ROWS_SETTING = "spark.swipewatch.pilotRows"
DEFAULT_PILOT_ROWS = 400_000

# The lookahead depth grows while at least this fraction of candidate splits is confirmed, and shrinks otherwise.
_MIN_PILOT_HIT_RATE = 0.6
# The most influential rows change as boosting progresses, so the pilot is resampled after this many trees.
_TREES_PER_PILOT_SAMPLE = 8

_EMPTY_NODE_STATS = Measured()


@dataclass(frozen=True)
class TrainingSpec:
    """Data and settings for one fit. ``labelled`` has the features, ``idx`` and ``is_fraud``, and is read repeatedly.

    Rows matching ``held_out`` are excluded from fitting both preprocessing and trees. ``patience`` enables early
    stopping after that many trees without improvement in held-out loss. ``start`` is a model to warm-start from: its
    inputs and trees are kept and the new trees are appended.
    """

    labelled: DataFrame
    settings: BoostingSettings
    held_out: Column | None = None
    patience: int | None = None
    start: Model | None = None


@dataclass(frozen=True)
class FitResult:
    """A trained model, with the mean log loss on the training and held-out rows after each new tree.

    ``train_rows`` holds the training row count of each new node.
    """

    model: Model
    fit_rows: int
    held_out_rows: int
    fit_losses: list[float]
    held_out_losses: list[float]
    train_rows: list[int]
    passes: int

    @property
    def best_trees(self) -> int:
        """The smallest number of trees that minimizes the held-out loss."""
        return int(np.argmin(self.held_out_losses)) + 1


def fit_model(
    labelled_df: DataFrame, settings: BoostingSettings, **options: object
) -> FitResult:
    """Fit one model. ``options`` are passed to ``TrainingSpec``."""
    return fit_models([TrainingSpec(labelled_df, settings, **options)])[0]


def fit_models(specs: Sequence[TrainingSpec]) -> list[FitResult]:
    """Fit several models at once, for example for cross-validation.

    Small fits share data passes. Large ones run concurrently, so that one's Spark tasks overlap with another's drafting.
    """
    spark = specs[0].labelled.sparkSession
    pilot_rows = int(
        spark.conf.get(PILOT_ROWS_SETTING, str(DEFAULT_PILOT_ROWS))
    ) // len(specs)
    specs_by_key = {_PreprocessingResult.key(spec): spec for spec in specs}
    preprocessed = dict(
        zip(
            specs_by_key,
            run_concurrently(
                spark,
                *(
                    partial(_PreprocessingResult, spec)
                    for spec in specs_by_key.values()
                ),
            ),
        )
    )
    boosters = [
        _Booster(spec, preprocessed[_PreprocessingResult.key(spec)]) for spec in specs
    ]
    num_threads = (
        min(len(boosters), MAX_THREADS)
        if all(booster.input.row_count > MIN_TASK_ROWS for booster in boosters)
        else 1
    )
    run_concurrently(
        spark,
        *(
            partial(
                _run_boosting, boosters[i::num_threads], pilot_rows, 1 / num_threads
            )
            for i in range(num_threads)
        ),
    )
    return [booster.result() for booster in boosters]


def refit_node_values(
    model: Model, labelled_df: DataFrame, settings: BoostingSettings
) -> Model:
    """Refit the model's node values on all of ``labelled_df``, keeping its inputs and splits.

    The returned nodes include ``train_rows``, the number of training rows that reach each node.
    """
    binning, nodes = to_bins(model)
    train_df = labelled_df.withColumns({"held_out": F.lit(False), "margin": F.lit(0.0)})
    train_rows = []
    with BinnedRows(
        [FitInput(train_df, train_df.count(), binning, replace(settings, subsample=1))]
    ) as binned_rows:
        for tree in np.split(nodes, Forest(nodes).roots[1:]):
            stats_by_node = binned_rows.measure({0: Draft(splits_of(tree))})[0]
            node_stats = [
                stats_by_node.get(node_id, _EMPTY_NODE_STATS)
                for node_id in tree["number"]
            ]
            tree["value"] = _compute_node_values(node_stats, settings)
            binned_rows.trees[0].append(tree)
            train_rows += [int(stats.size) for stats in node_stats]
    return Model(
        model.inputs,
        model.sorted_nodes().assign(node_value=nodes["value"], train_rows=train_rows),
    )


class _PreprocessingResult:
    """Row counts, model inputs and binning computed before boosting. Shared by specs with the same ``key``."""

    def __init__(self, spec: TrainingSpec):
        labelled_df = spec.labelled
        initial_model = spec.start
        is_held_out = F.lit(False) if spec.held_out is None else spec.held_out
        margin = (
            TreeScorer(labelled_df.sparkSession, initial_model).margin()
            if initial_model
            else F.lit(0.0)
        )
        self.row_counts = labelled_df.agg(
            F.count_if(~is_held_out), F.count_if(is_held_out)
        ).first()
        train_df = labelled_df.where(~is_held_out)
        self.inputs = (
            initial_model.inputs if initial_model else fit_model_inputs(train_df)
        )
        self.binning = build_binning(
            self.inputs, bin_edges(train_df, self.inputs, spec.settings.max_bins)
        )
        self.rows = labelled_df.withColumns({"held_out": is_held_out, "margin": margin})

    @staticmethod
    def key(spec: TrainingSpec) -> tuple[int, ...]:
        return (
            id(spec.labelled),
            id(spec.held_out),
            id(spec.start),
            spec.settings.max_bins,
        )


class _Booster:
    """Training state for one model. A node of the current tree is *settled* once a pass computes its exact statistics.

    The *frontier* is the set of topmost unsettled nodes. Splits found below a rejected candidate are not exact, but most
    rejected candidates misroute only a few rows, so the draft reuses them where the pilot repeats the same candidate.
    """

    def __init__(self, spec: TrainingSpec, preprocessed: _PreprocessingResult):
        self._training = spec
        self._settings = spec.settings
        self._inputs = preprocessed.inputs
        self.fit_rows, self._held_out_rows = preprocessed.row_counts
        self.input = FitInput(
            preprocessed.rows,
            sum(preprocessed.row_counts),
            preprocessed.binning,
            self._settings,
        )

        self._trees: list[np.ndarray] = []
        self._train_rows: list[int] = []
        self._settled: dict[int, Measured] = {}
        self._frontier = [1]
        self._guesses: dict[int, Split | None] = {}
        self._corrections: dict[tuple[int, Split | None], Split | None] = {}
        self._fit_losses: list[float] = []
        self._held_out_losses: list[float] = []
        self._passes = 0
        self._guessed_levels = self._settings.max_depth
        self._drafting: tuple[Examples, TreeRows, SplitSearch] | None = None

    @property
    def is_done(self) -> bool:
        losses = self._held_out_losses
        patience = self._training.patience
        should_stop_early = (
            patience is not None
            and bool(losses)
            and len(losses) - 1 - np.argmin(losses) >= patience
        )
        return len(losses) == self._settings.trees or should_stop_early

    def draft(self, pilot: Examples) -> Draft:
        """Extend the current tree down to small nodes using the pilot. After the last tree, only loss is evaluated."""
        if len(self._trees) == self._settings.trees:
            return Draft()
        if self._drafting is None or self._drafting[0] is not pilot:
            tree_args = self.input.binning.sizes, self._settings, len(self._trees)
            self._drafting = (
                pilot,
                TreeRows.drawn(pilot, *tree_args),
                SplitSearch(*tree_args),
            )
        (_, sampled_rows, split_search), self._guesses = self._drafting, {}
        frontier_ancestors = {
            node_id >> shift
            for node_id in self._frontier
            for shift in range(1, node_id.bit_length())
        }
        settled_splits = {
            node_id: self._settled[node_id].split for node_id in frontier_ancestors
        }
        small_nodes = set()
        small_node_threshold = self.input.small_node_rows

        def should_expand(node_id: int, row_indices: np.ndarray) -> bool:
            if node_id in self._settled or node_id >= 2**self._settings.max_depth:
                return False
            if (
                0 < len(row_indices) <= small_node_threshold
                and pilot.stands_for.take(row_indices).sum() <= small_node_threshold
            ):
                small_nodes.add(node_id)
            return node_id not in small_nodes

        def propose_split(node_id: int, histogram: np.ndarray) -> Split | None:
            ancestor_id = node_id >> self._guessed_levels
            if ancestor_id and ancestor_id not in self._settled:
                return None
            candidate = self._guesses[node_id] = split_search.best(histogram)
            return self._corrections.get((node_id, candidate), candidate)

        splits, open_nodes = dict(settled_splits), set()
        for leaf in sampled_rows.ends(settled_splits):
            for node in sampled_rows.descend(*leaf, should_expand, propose_split):
                if node.split:
                    splits[node.number] = node.split
                if node.histogram is not None:
                    open_nodes.add(node.number)
        return Draft(splits, frozenset(open_nodes), frozenset(small_nodes))

    def settle(
        self, draft: Draft, stats_by_node: Mapping[int, Measured]
    ) -> list[np.ndarray]:
        """Settle the nodes whose ancestor splits were confirmed. Return ``[tree]`` if the tree is complete, else ``[]``."""
        self._passes += 1
        if len(self._fit_losses) < len(self._trees):
            self._fit_losses.append(
                stats_by_node.get(1, _EMPTY_NODE_STATS).loss / max(self.fit_rows, 1)
            )
            self._held_out_losses.append(
                stats_by_node.get(HELD_OUT, _EMPTY_NODE_STATS).loss
                / max(self._held_out_rows, 1)
            )
            log.debug(
                "Tree %d: loss %.5f after %d passes",
                len(self._trees),
                self._fit_losses[-1],
                self._passes,
            )
        if self.is_done:
            return []

        node_queue, self._frontier = self._frontier, []
        for node_id in node_queue:
            self._settled[node_id] = stats_by_node.get(node_id, _EMPTY_NODE_STATS)
            if split := self._settled[node_id].split:
                is_confirmed = (
                    split == draft.splits[node_id]
                    if node_id in draft.splits
                    else 2 * node_id in stats_by_node
                )
                (node_queue if is_confirmed else self._frontier).extend(
                    [2 * node_id, 2 * node_id + 1]
                )
        self._corrections |= {
            key: stats_by_node.get(key[0], _EMPTY_NODE_STATS).split
            for key in self._guesses.items()
        }
        hits = [
            self._settled[node_id].split == draft.splits[node_id]
            for node_id in node_queue
            if node_id in draft.splits
        ]
        meets_hit_rate = sum(hits) >= _MIN_PILOT_HIT_RATE * len(hits)
        self._guessed_levels = (
            min(2 * self._guessed_levels + 1, MAX_DEPTH)
            if meets_hit_rate
            else self._guessed_levels // 2
        )
        return [] if self._frontier else [self._finish_tree()]

    def result(self) -> FitResult:
        nodes = from_bins(
            self._inputs, self.input.binning, np.concatenate(self._trees)
        ).nodes
        if initial_model := self._training.start:
            nodes = pd.concat(
                [
                    initial_model.nodes,
                    nodes.assign(
                        tree_no=nodes["tree_no"] + initial_model.tree_numbers[-1]
                    ),
                ]
            )
        log.info(
            "Fitted %d trees on %d rows in %d passes.",
            len(self._trees),
            self.fit_rows,
            self._passes,
        )
        model = Model(self._inputs, nodes.reset_index(drop=True))
        losses = self._fit_losses, self._held_out_losses
        return FitResult(
            model,
            self.fit_rows,
            self._held_out_rows,
            *losses,
            self._train_rows,
            self._passes,
        )

    def _finish_tree(self) -> np.ndarray:
        node_ids, node_stats = zip(*sorted(self._settled.items()))
        tree = np.zeros(len(node_ids), NODE_DTYPE)
        tree["tree"], tree["number"], tree["value"] = (
            len(self._trees),
            node_ids,
            _compute_node_values(node_stats, self._settings),
        )
        tree["is_leaf"] = [stats.split is None for stats in node_stats]
        tree[list(SPLIT_FIELDS)] = [stats.split or (0, 0, 0) for stats in node_stats]
        self._trees.append(tree)
        self._train_rows += [int(stats.size) for stats in node_stats]
        self._settled, self._frontier, self._corrections, self._drafting = (
            {},
            [1],
            {},
            None,
        )
        return tree


def _run_boosting(
    boosters: Sequence[_Booster], pilot_rows: int, core_share: float
) -> None:
    """Train the boosters to completion, sharing each pass over the data."""
    with BinnedRows([booster.input for booster in boosters], core_share) as binned_rows:
        pilots, trees_at_last_sample = (
            binned_rows.sample(range(len(boosters)), pilot_rows),
            0,
        )
        while drafts := {
            fit_id: booster.draft(pilots[fit_id])
            for fit_id, booster in enumerate(boosters)
            if not booster.is_done
        }:
            for fit_id, stats_by_node in binned_rows.measure(drafts).items():
                new_trees = boosters[fit_id].settle(drafts[fit_id], stats_by_node)
                binned_rows.trees[fit_id] += new_trees
                pilots[fit_id].add_trees(new_trees)
            sampled_fit_ids = [
                fit_id
                for fit_id in drafts
                if boosters[fit_id].fit_rows > pilot_rows > 0
                and not boosters[fit_id].is_done
            ]
            num_trees = min(
                (len(binned_rows.trees[fit_id]) for fit_id in sampled_fit_ids),
                default=0,
            )
            if num_trees >= trees_at_last_sample + _TREES_PER_PILOT_SAMPLE:
                pilots, trees_at_last_sample = (
                    pilots | binned_rows.sample(sampled_fit_ids, pilot_rows),
                    num_trees,
                )


def _compute_node_values(
    node_stats: Sequence[Measured], settings: BoostingSettings
) -> np.ndarray:
    """Return each node's Newton step scaled by the learning rate. Internal node values are used to explain scores."""
    gradients, hessians = np.array(
        [(stats.gradient, stats.curvature) for stats in node_stats]
    ).T
    return settings.learning_rate * settings.newton_step(gradients, hessians)
