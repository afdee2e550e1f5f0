"""Fit one effect per student and one per assessment, storing both in DataFrames.

A regression library would hold all coefficients in one vector, which grows with the dataset. Here
the observations are partitioned into blocks by student and never reshuffled. Given the assessment
effects, each block solves for its student effects exactly, so those are not shuffled either.

The remaining effects are shared across blocks: those of assessments and of accounts too large for
one block. Each pass proposes a Newton step for every shared effect, and the last few proposals are
combined by Anderson acceleration (Anderson, 1965). The driver collects only a few dot products
per pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from enum import Enum, auto

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zip_with,
)

from cohortlens.operators.student_blocks import (
    SHARED_EFFECT_KEY,
    StudentBlocks,
    student_blocks,
)
from cohortlens.schemas import ASSESSMENT_ID, STUDENT_ID
from cohortlens.session import spread
from cohortlens.tasks.effects import (
    MAX_LOGISTIC_STEP,
    LOCAL_EFFECTS_SCHEMA,
    SHARED_SUMS_SCHEMA,
    FittedBlock,
)
from cohortlens.workspace import materialise_as_parquet

EFFECT_COLUMNS = {STUDENT_ID: "student_effect", ASSESSMENT_ID: "assessment_effect"}

_ANDERSON_DEPTH = 8
_HISTORY_COLUMNS = ("proposal", "step")
# Keeps the mixing weights finite when steps are nearly collinear.
_ANDERSON_RIDGE = 1e-10
# Restart the acceleration if the step norm grows by more than this factor between passes.
_DIVERGENCE_FACTOR = 2
# Steps this small are floating-point rounding error, which further passes cannot reduce.
_STEP_NOISE_FLOOR = 1e-12


class ModelType(Enum):
    """How the sum of a student effect and an assessment effect relates to the target."""

    LINEAR = auto()
    """The expected target. The loss is half the squared error."""

    LOGISTIC = auto()
    """The log-odds that the binary target is 1. The loss is the negative log-likelihood."""


@dataclass(frozen=True)
class FittedEffects:
    """Fitted student and assessment effects, each with `observations` and `target_sum` columns."""

    students: DataFrame
    assessments: DataFrame
    passes: int


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_effects(
    observations: DataFrame,
    model_type: ModelType,
    penalty: float,
    tolerance: float,
    max_passes: int = 500,
) -> FittedEffects:
    """Minimise the model's loss on column `target` plus `penalty` / 2 times the squared effects.

    Every effect converges to within `tolerance` of its optimum (to first order for the logistic
    model). `observations` must have no nulls. It is read several times, so materialise it first.
    """
    if penalty <= 0:
        raise ValueError(
            "Without a positive penalty the effects have no unique best values"
        )
    accelerator, shared = _AndersonAccelerator(), None
    with student_blocks(observations) as blocks, closing(
        _IterationHistory()
    ) as history:
        problem = _OptimisationProblem(blocks, model_type, penalty)
        for passes in range(1, max_passes + 1):
            latest_pass = materialise_as_parquet(_newton_step(problem, shared))
            shared = history.extended_by(latest_pass)
            error, dot_products = _compute_convergence_stats(shared)
            if error <= tolerance:
                return _effects(problem, latest_pass, passes)
            shared = shared.withColumn(
                "effect",
                _accelerated_effect(problem, accelerator.weights(dot_products)),
            )
    raise RuntimeError(f"The effects did not settle in {max_passes} passes")


@dataclass(frozen=True)
class _OptimisationProblem:
    blocks: StudentBlocks
    model: ModelType
    penalty: float

    def from_blocks(
        self,
        shared: DataFrame | None,
        output_fn: Callable[[FittedBlock], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Fit each block's student effects given the `shared` effects, then apply `output_fn`."""
        is_logistic = self.model is ModelType.LOGISTIC
        penalty = self.penalty

        def fit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    yield output_fn(FittedBlock(block, is_logistic, penalty))

        return self.blocks.given(shared).mapInArrow(fit_blocks, schema)

    def limited(self, step: Column) -> Column:
        limit = MAX_LOGISTIC_STEP if self.model is ModelType.LOGISTIC else math.inf
        return greatest(least(step, lit(limit)), lit(-limit))


def _newton_step(problem: _OptimisationProblem, shared: DataFrame | None) -> DataFrame:
    """Run one pass and return the shared effects with their Newton `proposal` and weighted `step`.

    The Hessian is diagonally dominant, with `firmness` as each effect's margin. The largest `error`
    therefore bounds every effect's distance from its optimum, and a student effect's error is
    bounded by that of the student's assessments.
    """
    partial_sums = problem.from_blocks(
        shared, FittedBlock.shared_sums, SHARED_SUMS_SCHEMA
    )
    # These sums do not depend on the effects, so they are only shuffled in the first pass.
    invariant_cols = ["observations", "target_sum"]
    if problem.model is ModelType.LINEAR:
        invariant_cols += ["curvature", "firmness"]
    reused_cols = [*SHARED_EFFECT_KEY, *([] if shared is None else invariant_cols)]
    sums = partial_sums.groupBy(*SHARED_EFFECT_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in partial_sums.columns
            if name not in reused_cols
        )
    )
    if shared is None:
        sums = sums.withColumn("effect", lit(0.0))
    else:
        sums = sums.join(
            shared.select(*reused_cols, "effect").hint("shuffle_hash"),
            [*SHARED_EFFECT_KEY],
        )
    neg_gradient = col("residual") - problem.penalty * col("effect")
    curvature = col("curvature") + problem.penalty
    step = problem.limited(neg_gradient / curvature)
    error = F.abs(neg_gradient) / (col("firmness") + problem.penalty)
    return sums.select(
        *SHARED_EFFECT_KEY,
        *("effect", *invariant_cols),
        (col("effect") + step).alias("proposal"),
        (step * sqrt(curvature)).alias("step"),
        when(F.abs(step) > _STEP_NOISE_FLOOR, error).alias("error"),
    )


class _IterationHistory:
    """Results of the last few passes, cached and co-partitioned so joins need no shuffle."""

    def __init__(self):
        self._tables: list[DataFrame] = []

    def extended_by(self, latest_pass: DataFrame) -> DataFrame:
        """Record a pass and return it with arrays of recent `proposals` and `steps`, newest first."""
        if len(self._tables) == _ANDERSON_DEPTH:
            self._tables.pop().unpersist()
        self._tables.insert(0, spread(latest_pass, *SHARED_EFFECT_KEY).persist())
        joined = self._tables[0]
        lags = range(1, len(self._tables))
        for lag in lags:
            earlier_pass = self._tables[lag].select(
                *SHARED_EFFECT_KEY,
                *(col(name).alias(f"{name}_{lag}") for name in _HISTORY_COLUMNS),
            )
            joined = joined.join(
                earlier_pass.hint("shuffle_hash"), [*SHARED_EFFECT_KEY]
            )
        history_arrays = (
            array(n, *(f"{n}_{lag}" for lag in lags)).alias(f"{n}s")
            for n in _HISTORY_COLUMNS
        )
        return joined.select(*latest_pass.columns, *history_arrays)

    def close(self) -> None:
        for table in self._tables:
            table.unpersist()


def _compute_convergence_stats(shared: DataFrame) -> tuple[float, list[float]]:
    """Return the error bound and the dot products of the latest step with each recent step."""
    dot_product_exprs = (
        F.sum(get("steps", 0) * get("steps", lag)) for lag in range(_ANDERSON_DEPTH)
    )
    error, *dot_products = shared.agg(F.max("error"), *dot_product_exprs).first()
    return error or 0, [product for product in dot_products if product is not None]


class _AndersonAccelerator:
    """Computes mixing weights for recent passes that minimise the norm of their combined step."""

    def __init__(self):
        self._products = np.empty((0, 0))

    def weights(self, dot_products: list[float]) -> list[float]:
        """Add a row to the Gram matrix and return a weight per retained pass, newest first."""
        is_diverging = (
            self._products.size
            and dot_products[0] > _DIVERGENCE_FACTOR**2 * self._products[0, 0]
        )
        num_retained = (
            0 if is_diverging else min(len(self._products), len(dot_products) - 1)
        )
        self._products = np.pad(self._products[:num_retained, :num_retained], (1, 0))
        self._products[0] = self._products[:, 0] = dot_products[: num_retained + 1]
        norms = np.sqrt(np.diag(self._products))
        cosines = self._products / np.outer(norms, norms) + _ANDERSON_RIDGE * np.eye(
            num_retained + 1
        )
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        return (weights / weights.sum()).tolist()


def _accelerated_effect(problem: _OptimisationProblem, weights: list[float]) -> Column:
    # An array literal is not inlined by codegen, so all passes can reuse the same generated code.
    terms = zip_with(
        "proposals", lit(weights), lambda proposal, weight: proposal * weight
    )
    weighted_sum = aggregate(
        array_compact(terms), lit(0.0), lambda acc, term: acc + term
    )
    return col("effect") + problem.limited(weighted_sum - col("effect"))


def _effects(
    problem: _OptimisationProblem, shared: DataFrame, passes: int
) -> FittedEffects:
    def rename_columns(effects: DataFrame, id_col: str) -> DataFrame:
        return effects.withColumnsRenamed(
            {"id": id_col, "effect": EFFECT_COLUMNS[id_col]}
        )

    local_effects = problem.from_blocks(
        shared, FittedBlock.own_effects, LOCAL_EFFECTS_SCHEMA
    )
    is_student = col("is_student")
    students = local_effects.unionByName(
        shared.filter(is_student).select(*local_effects.columns)
    )
    assessments = shared.filter(~is_student).select(*local_effects.columns)
    return FittedEffects(
        rename_columns(students, STUDENT_ID),
        rename_columns(assessments, ASSESSMENT_ID),
        passes,
    )
