"""Pack observations into blocks and fit the student effects local to each block.

Each block indexes its students and assessments from 0. Its *shared* effects are those that other
blocks may also need: assessment effects first, then the effects of students split across blocks.
*Local* students have all their observations in one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PACKED_BLOCK_SCHEMA = (
    "students array<long>, shared_ids array<long>, n_assessments int, is_split array<boolean>, "
    "student_of binary, assessment_of binary, targets binary"
)
SHARED_SUMS_SCHEMA = (
    "is_student boolean, id long, observations long, target_sum double, "
    "residual double, curvature double, firmness double"
)
LOCAL_EFFECTS_SCHEMA = "id long, effect double, observations long, target_sum double"

# A Newton step on the log-odds is guaranteed to reduce the loss if it does not exceed this size.
MAX_LOGISTIC_STEP = 1.0
_STEP_TOLERANCE = 1e-8


def pack(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows grouped by student into blocks of at most `block_rows`, one output row per block.

    Input rows have `student`, `assessment`, `target` and `is_split`, which must be true for any
    student with more rows than fit in a block. Only flagged students are split across blocks.
    """
    pending = None
    for batch in batches:
        incoming = pa.table(batch)
        pending = incoming if pending is None else pa.concat_tables([pending, incoming])
        while len(pending) > block_rows:
            end = block_rows
            if not pending["is_split"][end].as_py():
                students = pending["student"][: end + 1].to_numpy()
                end = int(np.argmax(students == students[-1]))
            yield _pack_block(pending[:end])
            pending = pending[end:]
    if pending:
        yield _pack_block(pending)


def _pack_block(rows: pa.Table) -> pa.RecordBatch:
    students, first_row_idx, student_idx = np.unique(
        rows["student"], return_index=True, return_inverse=True
    )
    assessments, assessment_idx = np.unique(rows["assessment"], return_inverse=True)
    is_split = rows["is_split"].to_numpy()[first_row_idx]
    return pa.record_batch(
        {
            "students": [students],
            "shared_ids": [np.concatenate([assessments, students[is_split]])],
            "n_assessments": pa.array([len(assessments)], pa.int32()),
            "is_split": [is_split],
            "student_of": [student_idx.astype("<i4").tobytes()],
            "assessment_of": [assessment_idx.astype("<i4").tobytes()],
            "targets": [rows["target"].to_numpy().astype("<f8").tobytes()],
        }
    )


class FittedBlock:
    """A packed block with local student effects fitted while holding `shared_effects` fixed."""

    def __init__(self, block: pa.StructScalar, is_logistic: bool, penalty: float):
        self._students, self._shared_ids, self._is_split, shared_effects = (
            block[name].values.to_numpy(zero_copy_only=False)
            for name in ("students", "shared_ids", "is_split", "shared_effects")
        )
        self._n_assessments = block["n_assessments"].as_py()
        self._student_of = np.frombuffer(block["student_of"].as_buffer(), "<i4")
        self._assessment_of = np.frombuffer(block["assessment_of"].as_buffer(), "<i4")
        self._targets = np.frombuffer(block["targets"].as_buffer(), "<f8")
        self._is_logistic = is_logistic
        self._penalty = penalty
        self._given = shared_effects[self._assessment_of]
        self._effects = np.zeros(len(self._students))
        self._effects[self._is_split] = shared_effects[self._n_assessments :]
        # A linear model converges in one Newton step.
        while self._newton_step() > _STEP_TOLERANCE and is_logistic:
            pass

    def _by_student(self, values: np.ndarray | None) -> np.ndarray:
        return np.bincount(self._student_of, values)

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the residual and loss curvature for each observation."""
        linear_predictor = self._given + self._effects[self._student_of]
        if not self._is_logistic:
            return self._targets - linear_predictor, np.ones(len(linear_predictor))
        probability = (1 + np.tanh(linear_predictor / 2)) / 2
        return self._targets - probability, probability * (1 - probability)

    def _newton_step(self) -> float:
        residual, curvature = map(self._by_student, self._derivatives())
        step = (residual - self._penalty * self._effects) / (curvature + self._penalty)
        step[self._is_split] = 0
        max_step = MAX_LOGISTIC_STEP if self._is_logistic else np.inf
        self._effects += np.clip(step, -max_step, max_step)
        return np.abs(step).max()

    def shared_sums(self) -> pa.RecordBatch:
        """Return this block's contribution to the loss derivatives for each shared effect.

        Local student effects partly offset a change in an assessment effect. `curvature` accounts
        for this when one effect changes alone, and `firmness` when all change together, which is
        the direction of least curvature.
        """

        def sum_by_shared_effect(values: np.ndarray | None) -> np.ndarray:
            split_student_sums = self._by_student(values)[self._is_split]
            return np.concatenate(
                [np.bincount(self._assessment_of, values), split_student_sums]
            )

        residual, curvature = self._derivatives()
        inverse_hessian = (
            ~self._is_split / (self._by_student(curvature) + self._penalty)
        )[self._student_of]
        return pa.record_batch(
            {
                "is_student": np.arange(len(self._shared_ids)) >= self._n_assessments,
                "id": self._shared_ids,
                "observations": sum_by_shared_effect(None),
                "target_sum": sum_by_shared_effect(self._targets),
                "residual": sum_by_shared_effect(residual),
                "curvature": sum_by_shared_effect(
                    curvature * (1 - curvature * inverse_hessian)
                ),
                "firmness": sum_by_shared_effect(
                    curvature * self._penalty * inverse_hessian
                ),
            }
        )

    def own_effects(self) -> pa.RecordBatch:
        """Return the fitted effects of this block's local students."""
        columns = {
            "id": self._students,
            "effect": self._effects,
            "observations": self._by_student(None),
            "target_sum": self._by_student(self._targets),
        }
        return pa.record_batch(columns).filter(~self._is_split)
