"""Test the effects solver against a dense Newton solver, and its shuffle-reducing block layout."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.operators.effects import ModelType, fit_effects
from cohortlens.operators.ordered import HOT_GROUP_ROWS_SETTING
from cohortlens.operators.student_blocks import student_blocks
from cohortlens.tasks.effects import pack

OBSERVATIONS_SCHEMA = "id_student long, id_assessment long, target double"


def solve_dense(rows: list[tuple], model: ModelType, penalty: float) -> dict:
    effect_keys = sorted({(factor, row[factor]) for row in rows for factor in (0, 1)})
    design_matrix = np.array(
        [[row[factor] == key for factor, key in effect_keys] for row in rows], float
    )
    targets = np.array([row[2] for row in rows])
    effects = np.zeros(len(effect_keys))
    for _ in range(60):
        predicted, weights = design_matrix @ effects, 1
        if model is ModelType.LOGISTIC:
            predicted = 1 / (1 + np.exp(-predicted))
            weights = predicted * (1 - predicted)
        hessian = design_matrix.T * weights @ design_matrix + penalty * np.eye(
            len(effect_keys)
        )
        negative_gradient = design_matrix.T @ (targets - predicted) - penalty * effects
        effects += np.linalg.solve(hessian, negative_gradient) / 2
    return dict(zip(effect_keys, effects))


def generate_skewed_observations(model: ModelType) -> list[tuple]:
    """Generate a chain of overlapping cohorts, an assessment they all pass and a hot student key."""
    rng = random.Random(1)
    pairs = [
        (student_id, student_id // 4 + offset)
        for student_id in range(48)
        for offset in range(3)
    ]
    pairs += [(2**40, assessment_id) for assessment_id in range(40)] + pairs[:5]
    marks = [(*pair, 3.0 * pair[1] - 20 + rng.gauss(0, 9)) for pair in pairs]
    marks += [(student_id, -1, 30.0) for student_id in range(48)]
    return (
        marks
        if model is ModelType.LINEAR
        else [(s, a, float(mark > 0)) for s, a, mark in marks]
    )


@pytest.mark.parametrize("model", ModelType)
def test_effects_match_dense_solution_when_skewed_student_is_split(
    spark, configure, model
):
    configure({HOT_GROUP_ROWS_SETTING: 16, "spark.sql.shuffle.partitions": 3})
    rows = generate_skewed_observations(model)
    result = fit_effects(
        spark.createDataFrame(rows, OBSERVATIONS_SCHEMA),
        model,
        penalty=1,
        tolerance=0.005,
    )
    effects_by_factor = result.students.collect(), result.assessments.collect()
    fitted = {
        (factor, row[0]): row[1]
        for factor in (0, 1)
        for row in effects_by_factor[factor]
    }
    assert fitted == pytest.approx(solve_dense(rows, model, 1), abs=0.005)
    for factor in (0, 1):
        counts = Counter(row[factor] for row in rows)
        assert sorted(
            (row[0], row.observations) for row in effects_by_factor[factor]
        ) == sorted(counts.items())
    assert result.passes <= 25


def test_empty_input_returns_no_effects_and_zero_penalty_raises(spark):
    empty_df = spark.createDataFrame([], OBSERVATIONS_SCHEMA)
    result = fit_effects(empty_df, ModelType.LOGISTIC, penalty=1, tolerance=0.01)
    assert result.students.count() == result.assessments.count() == 0
    with pytest.raises(ValueError):
        fit_effects(empty_df, ModelType.LINEAR, penalty=0, tolerance=0.01)


def test_blocks_colocate_cohorts_regardless_of_student_ids(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    ids = iter(random.Random(2).sample(range(10**9), 5000))
    rows = []
    for _ in range(100):
        assessment_ids = [-1, *(next(ids) for _ in range(6))]
        rows += [
            (s, a, 1.0) for s in [next(ids) for _ in range(20)] for a in assessment_ids
        ]
    with student_blocks(spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)) as blocks:
        block_sizes = [len(block.targets) // 8 for block in blocks.packed.collect()]
        assert sum(block_sizes) == len(rows) and max(block_sizes) < len(rows) / 8
        # With random partitioning, each of the 600 assessments would be needed in about 12 blocks.
        assert blocks.routes.count() <= 600 + 7 * len(block_sizes)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 12), min_size=1, max_size=12),
    st.integers(1, 8),
    st.integers(1, 20),
)
def test_pack_preserves_rows_and_splits_only_flagged_students(
    group_sizes, block_rows, batch_rows
):
    rows = [
        {
            "student": student_id,
            "assessment": a,
            "target": a / 2,
            "is_split": size > block_rows,
        }
        for student_id, size in enumerate(group_sizes)
        for a in range(size)
    ]
    unpacked_rows, unsplit_students = [], []
    for packed_batch in pack(
        pa.Table.from_pylist(rows).to_batches(batch_rows), block_rows
    ):
        [block] = packed_batch.to_pylist()
        student_ids = np.take(
            block["students"], np.frombuffer(block["student_of"], "<i4")
        )
        assessment_ids = np.take(
            block["shared_ids"], np.frombuffer(block["assessment_of"], "<i4")
        )
        assert 0 < len(student_ids) <= block_rows
        unpacked_rows += zip(
            student_ids, assessment_ids, np.frombuffer(block["targets"], "<f8")
        )
        unsplit_students += [
            s
            for s, is_split in zip(block["students"], block["is_split"])
            if not is_split
        ]
    assert unpacked_rows == [
        (row["student"], row["assessment"], row["target"]) for row in rows
    ]
    assert unsplit_students == [
        student_id for student_id, size in enumerate(group_sizes) if size <= block_rows
    ]
