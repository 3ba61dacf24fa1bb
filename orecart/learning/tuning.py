"""Cross-validation that records per-fold scores and handles folds that cannot be scored."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from orecart.runtime import (
    CONCURRENT_JOBS,
    get_parallelism,
    map_concurrently,
    materialize,
)

MIN_VALUES_PER_TASK = 250_000
MAX_VALUES_PER_TASK = 16_000_000
_LOW_OVERHEAD_TASK_COUNT = 16
_MAX_MERGED_TASKS = 12

FoldEvaluator = Callable[[Sequence[dict], DataFrame, DataFrame], Sequence[float | None]]


@dataclass(frozen=True)
class Trial:
    """A hyperparameter combination and its per-fold scores, with ``None`` for folds that could not be scored."""

    setting: dict
    fold_scores: list[float | None]

    @property
    def mean(self) -> float | None:
        scores = [score for score in self.fold_scores if score is not None]
        return fmean(scores) if scores else None


def build_param_grid(**param_values: Sequence) -> list[dict]:
    """Return the Cartesian product of the parameter values. The last parameter varies fastest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def select_best_trial(trials: Sequence[Trial], greatest: bool) -> Trial:
    """Return the trial with the best mean score. Unscored trials rank last, and ties go to the earlier trial."""
    sign = -1 if greatest else 1
    return min(
        trials, key=lambda trial: math.inf if trial.mean is None else sign * trial.mean
    )


def choose_task_count(
    parallelism: int,
    num_values: int,
    least: int = MIN_VALUES_PER_TASK,
    most: int = MAX_VALUES_PER_TASK,
) -> int:
    """Choose the task count for an iterative fit, targeting ``least`` to ``most`` values per task.

    An iterative fit runs hundreds of short stages and merges all task results after each. More tasks mean less work
    per task but a costlier merge, so the optimum grows with the square root of the data size, up to ``parallelism``.
    """
    max_tasks = num_values // least
    return max(
        1,
        min(parallelism, max_tasks, math.isqrt(_LOW_OVERHEAD_TASK_COUNT * max_tasks)),
        math.ceil(num_values / most),
    )


def cross_validate(
    rows: DataFrame,
    is_usable: Sequence[bool],
    param_groups: Sequence[Sequence[dict]],
    evaluate_fold: FoldEvaluator,
) -> list[Trial]:
    """Score every parameter combination on each usable ``fold``, running fits concurrently.

    ``evaluate_fold(param_maps, train_df, validation_df)`` is called once per group and fold, so combinations that can
    share a fit belong in one group. All folds of a group start together, as stragglers would leave most cores idle.
    """

    def run_job(job: tuple[int, int]) -> Sequence[float | None]:
        group_idx, fold = job
        return evaluate_fold(
            param_groups[group_idx],
            rows.filter(f"fold <> {fold}"),
            rows.filter(f"fold = {fold}"),
        )

    folds = range(len(is_usable))
    # Grids list their most expensive combinations last. Running those first keeps the cluster busy to the end.
    jobs = [
        (group_idx, fold)
        for group_idx in reversed(range(len(param_groups)))
        for fold in folds
        if is_usable[fold]
    ]
    scores = dict(
        zip(
            jobs,
            map_concurrently(
                rows.sparkSession, run_job, jobs, max(CONCURRENT_JOBS, len(folds))
            ),
        )
    )
    return [
        Trial(
            params,
            [
                scores[group_idx, fold][param_idx] if is_usable[fold] else None
                for fold in folds
            ],
        )
        for group_idx, param_maps in enumerate(param_groups)
        for param_idx, params in enumerate(param_maps)
    ]


@dataclass(frozen=True)
class TrainingSet:
    """A cached DataFrame of ``features``, ``label`` and ``fold``. ``usable`` flags the folds that can be scored."""

    rows: DataFrame
    size: int
    width: int
    usable: list[bool]
    lacks_class: bool

    @property
    def compact_rows(self) -> DataFrame:
        """The rows coalesced into fewer partitions, for concurrent fits or for training many deep trees.

        In tree training, every task sends a histogram per feature and node, however few rows it has.
        """
        slots_per_job = max(
            2, math.ceil(get_parallelism(self.rows.sparkSession) / CONCURRENT_JOBS)
        )
        min_partitions = math.ceil(self.rows.rdd.getNumPartitions() / _MAX_MERGED_TASKS)
        return self.rows.coalesce(max(slots_per_job, min_partitions))


@contextmanager
def training_set(
    rows: DataFrame,
    width: int,
    folds: int,
    *,
    two_classes: bool,
    values_per_row: int | None = None,
) -> Iterator[TrainingSet]:
    """Partition and cache rows of ``features``, ``label`` and a uniform ``draw`` for repeated fits; unpersist on exit.

    ``folds`` is reduced if there are too few rows or, with ``two_classes``, too few in the minority class. For sparse
    vectors, pass the typical number of non-zero values as ``values_per_row``.
    """
    class_col = (col("label").cast("int") if two_classes else lit(0)).alias("kind")
    classes = (0, 1) if two_classes else (0,)
    class_counts = Counter(dict(rows.groupBy(class_col).count().collect()))
    folds = max(2, min(folds, *(class_counts[label] for label in classes)))
    num_tasks = choose_task_count(
        get_parallelism(rows.sparkSession),
        class_counts.total() * (values_per_row or width),
    )
    fold_col = floor(col("draw") * folds).alias("fold")
    partitioned_df = rows.repartition(num_tasks, "draw").sortWithinPartitions("draw")
    train_df = materialize(partitioned_df.select("features", "label", fold_col))
    train_df.persist()
    try:
        count_rows = train_df.groupBy("fold", class_col).count().collect()
        fold_counts = Counter(
            {(fold, label): count for fold, label, count in count_rows}
        )
        is_usable = [
            all(0 < fold_counts[fold, label] < class_counts[label] for label in classes)
            for fold in range(folds)
        ]
        yield TrainingSet(
            train_df,
            class_counts.total(),
            width,
            is_usable,
            lacks_class=len(class_counts) < len(classes),
        )
    finally:
        train_df.unpersist()
