"""Partition observations once into blocks of classmates for reuse by iterative solvers.

Each iteration sends a block its shared effects and gets back one partial sum per effect. Students
in a cohort take the same assessments, so co-locating them reduces shuffle volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from cohortlens.operators.joins import skew_join
from cohortlens.operators.ordered import get_hot_group_threshold
from cohortlens.schemas import ASSESSMENT_ID, STUDENT_ID
from cohortlens.session import bounded_tasks, get_shuffle_partitions, spread
from cohortlens.tasks.effects import PACKED_BLOCK_SCHEMA, pack
from cohortlens.workspace import materialise_as_parquet, materialise

SHARED_EFFECT_KEY = ("is_student", "id")

# Assessments with more students than this, such as placement quizzes, are a poor signal of cohort.
_CLASS_SIZE = 1000


@dataclass(frozen=True)
class StudentBlocks:
    """Blocks (`packed`, one row each) and their `routes` (one row per block and shared effect)."""

    packed: DataFrame
    routes: DataFrame

    def given(self, effects: DataFrame | None) -> DataFrame:
        """Return the blocks with `shared_effects` joined from `effects`, or zeros if it is None."""
        if effects is None:
            zeros = array_repeat(lit(0.0), size("shared_ids"))
            return self.packed.withColumn("shared_effects", zeros)
        sorted_effects = sort_array(collect_list(struct("slot", "effect")))
        # An effect has at most one route per block, so no key is skewed and routes need no shuffle.
        current_effects = effects.select(*SHARED_EFFECT_KEY, "effect").hint(
            "shuffle_hash"
        )
        block_effects = (
            self.routes.join(current_effects, [*SHARED_EFFECT_KEY])
            .groupBy("block")
            .agg(sorted_effects["effect"].alias("shared_effects"))
        )
        return self.packed.join(block_effects.hint("shuffle_hash"), "block")


@contextmanager
def student_blocks(observations: DataFrame) -> Iterator[StudentBlocks]:
    """Pack (student, assessment, `target`) rows into blocks, cached until the context exits.

    A block has at most `spark.cohortlens.hotGroupRows` observations. Each student's rows stay in
    one block, except for shared accounts above that limit, which are split by assessment.
    """
    with bounded_tasks(observations):
        blocks = _build_student_blocks(observations)
        blocks.packed.persist()
        blocks.routes.persist()
        try:
            yield blocks
        finally:
            blocks.routes.unpersist()
            blocks.packed.unpersist()


def _build_student_blocks(observations: DataFrame) -> StudentBlocks:
    spark = observations.sparkSession
    block_rows = get_hot_group_threshold(spark)
    range_keys = ["home", "student", when(col("is_split"), col("assessment"))]
    blocks = (
        _with_home_assessment(observations, block_rows)
        .repartitionByRange(get_shuffle_partitions(spark), *range_keys)
        .sortWithinPartitions("home", "student", "assessment")
        .drop("home")
        .mapInArrow(partial(pack, block_rows=block_rows), PACKED_BLOCK_SCHEMA)
    )
    # Range boundaries are sampled, so a lost block must be re-read rather than recomputed.
    packed = materialise(blocks.withColumn("block", monotonically_increasing_id()))
    slots = packed.select(
        "block", "n_assessments", posexplode("shared_ids").alias("slot", "id")
    )
    routes = slots.withColumn("is_student", col("slot") >= col("n_assessments"))
    return StudentBlocks(
        spread(packed, "block"),
        spread(routes.drop("n_assessments"), *SHARED_EFFECT_KEY),
    )


def _with_home_assessment(observations: DataFrame, block_rows: int) -> DataFrame:
    """Add `home`, each student's lowest class-sized assessment ID, used to co-locate classmates.

    The few oversized assessments and students are flagged by lookup, so rows are shuffled once.
    """
    typed_rows = observations.select(
        col(STUDENT_ID).cast("long").alias("student"),
        col(ASSESSMENT_ID).cast("long").alias("assessment"),
        col("target").cast("double").alias("target"),
    )

    def flag_large_keys(
        df: DataFrame, key: str, threshold: int, flag_col: str
    ) -> DataFrame:
        large_keys = materialise_as_parquet(
            typed_rows.groupBy(key).count().filter(col("count") > threshold).select(key)
        )
        return skew_join(df, large_keys.withColumn(flag_col, lit(True)), key, "left")

    flagged_rows = flag_large_keys(typed_rows, "assessment", _CLASS_SIZE, "is_large")
    flagged_rows = flag_large_keys(flagged_rows, "student", block_rows, "is_split")
    split_key = when(col("is_split"), col("assessment")).alias("part")
    student_window = Window.partitionBy("student", "part")
    min_class_assessment = F.min(
        when(col("is_large").isNull(), col("assessment"))
    ).over(student_window)
    return (
        flagged_rows.select(*typed_rows.columns, "is_large", split_key)
        .repartition("student", "part")
        .select(
            *typed_rows.columns,
            coalesce(
                min_class_assessment, F.min("assessment").over(student_window)
            ).alias("home"),
            col("part").isNotNull().alias("is_split"),
        )
    )
