"""Tests that the skew-aware operators return correct results and balance rows across partitions."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from cohortlens.assessments.items import compute_pairwise_correlations
from cohortlens.assessments.jobs import assessment_pair_correlation
from cohortlens.operators.components import find_connected_components
from cohortlens.operators.joins import skew_join
from cohortlens.operators.ordered import (
    HOT_GROUP_ROWS_SETTING,
    with_ordered_windows,
    compute_value_ranks,
)
from cohortlens.operators.pairs import fan_out_join, join_candidate_pairs
from cohortlens.registry import get_reference_sql
from cohortlens.upkeep.corrections import filter_candidate_attempts
from tests import school
from tests.compare import assert_matches_sql, assert_rows_equal


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with two thirds of its rows on key 0, and lower the skew thresholds."""
    configure(
        {
            HOT_GROUP_ROWS_SETTING: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 500)
    return spark.range(60_000, numPartitions=8).select(key.alias("key"), "id")


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(skewed):
    totals = skewed.groupBy("key").agg(count("*").alias("rows"))

    def measure_skew(joined: DataFrame) -> float:
        return max_partition_fraction(joined.filter(col("rows") + col("id") > 0))

    assert measure_skew(skewed.join(totals, "key")) > 0.6
    assert measure_skew(skew_join(skewed, totals, "key")) < 0.15


def test_skew_join_preserves_columns_that_collide_with_internal_names(spark):
    left = spark.sql("SELECT 1 AS key, 'left' AS _key_hash")
    right = spark.sql("SELECT 1 AS key, 'right' AS _KEY_HASH_")
    assert_rows_equal(skew_join(left, right, "key"), [(1, "left", "right")])


def test_ordered_windows_split_hot_group_across_partitions(skewed):
    windowed = with_ordered_windows(
        skewed, ["key"], ["id"], nearby=lambda w: {"before": lag("id").over(w)}
    )
    assert (
        max_partition_fraction(windowed.filter(col("before") + col("seq") > 0)) < 0.25
    )


def test_candidate_attempts_are_balanced_without_aqe_skew_join(skewed, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    attempts = skewed.selectExpr(
        "key AS id_assessment",
        "key AS id_student",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, id) AS submitted_at",
    )
    candidates = filter_candidate_attempts(
        attempts.withColumnRenamed("submitted_at", "changed_at"), attempts
    )
    assert candidates.count() == 60_000
    assert max_partition_fraction(candidates) < 0.25


def test_fan_out_join_splits_high_fan_out_key_despite_small_input(spark, configure):
    configure({HOT_GROUP_ROWS_SETTING: 1000, "spark.sql.shuffle.partitions": 32})

    def make_join_input(name: str, size: int) -> DataFrame:
        key = when(col("id") < 3, col("id")).when(col("id") > 3, 9)
        return spark.range(size, numPartitions=1).select(
            key.alias("key"), col("id").alias(name)
        )

    left = make_join_input("student", 400)
    right = make_join_input("assessment", 100)
    joined = fan_out_join(left, right, ["key"], "student")
    assert max_partition_fraction(joined) < 0.2
    assert_rows_equal(joined, left.join(right, "key").collect())


@pytest.mark.parametrize("hot_rows", [1, 7, 10_000])
def test_ordered_window_results_are_independent_of_hot_group_threshold(
    spark, configure, hot_rows
):
    configure({HOT_GROUP_ROWS_SETTING: hot_rows})
    rng = random.Random(3)
    sizes = {"hot": 90, None: 25, "few": 3, "one": 1}
    groups = {
        key: [rng.choice([None, 1, 5, 9]) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, -i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    expected = []
    for key, values in groups.items():
        sums = list(itertools.accumulate(value or 0 for value in values))
        padded = [None, None, *values, None]
        expected += [
            (key, -i, value, i + 1, sums[i], sums[-1], padded[i], padded[i + 3])
            for i, value in enumerate(values)
        ]
    amount = coalesce("value", lit(0))
    windowed = with_ordered_windows(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, at int, value int"
        ),
        ["key"],
        [desc("at")],
        running={"so_far": amount},
        overall={"in_all": amount},
        nearby=lambda w: {
            "two_back": lag("value", 2).over(w),
            "next": lead("value").over(w),
        },
        reach=2,
    )
    assert_rows_equal(windowed, expected)


def test_value_ranks_count_ties(spark, everything_hot):
    values = [3, 1, 3, 3, 2, 9, 3, 1]
    ranks = compute_value_ranks(
        spark.createDataFrame([("a", v) for v in values], "k string, v int"), ["k"], "v"
    )
    assert_rows_equal(
        ranks,
        [("a", v, values.count(v), sum(x < v for x in values), 8) for v in set(values)],
    )


@pytest.mark.parametrize("busy_students", [0, 2, 5])
def test_frequent_pairs_are_complete_despite_pruning_heavy_hitters(
    spark, configure, busy_students
):
    configure({HOT_GROUP_ROWS_SETTING: 30})
    rng = random.Random(busy_students)
    itemsets = {
        student: rng.sample(range(12), rng.randint(1, 4)) for student in range(40)
    }
    itemsets |= {100 + student: range(40 + student) for student in range(busy_students)}
    expected = Counter(
        pair
        for items in itemsets.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    rows = [(student, item) for student, items in itemsets.items() for item in items]
    df = spark.createDataFrame(rows, "id_student long, a int")
    pairs = join_candidate_pairs(
        df, df.toDF("id_student", "b"), [], ("a", "b"), 4, col("a") < col("b")
    )
    actual = {
        (row.a, row.b): row[2] for row in pairs.groupBy("a", "b").count().collect()
    }
    assert {p: n for p, n in actual.items() if n >= 4} == {
        p: n for p, n in expected.items() if n >= 4
    }
    if busy_students == 2:
        assert max(b for _, b in actual) < 12


@pytest.mark.parametrize("same_rows", [True, False])
def test_gather_mode_matches_inner_join_with_null_keys_and_duplicates(spark, same_rows):
    rows = [
        (student, "large", item) for student in (*range(30), None) for item in range(3)
    ]
    rows += [
        (1, group, item) for group in ("small", "", None) for item in (5, 6, 6, None)
    ]
    left = spark.createDataFrame(rows, "id_student long, cohort string, a int")
    right = (left if same_rows else left.filter("a > 0")).withColumnRenamed("a", "b")
    pairs = join_candidate_pairs(left, right, ["cohort"], ("a", "b"), 1, gather=True)
    assert_rows_equal(pairs, left.join(right, ["id_student", "cohort"]).collect())


@pytest.mark.parametrize("hot_rows", [1000, 100_000])
def test_gather_mode_splits_skewed_group_across_partitions(skewed, configure, hot_rows):
    configure({HOT_GROUP_ROWS_SETTING: hot_rows})
    left = skewed.selectExpr(
        "key", "id AS id_student", "explode(array(id, id + 1)) AS a"
    )
    right = left.withColumnRenamed("a", "b")
    pairs = join_candidate_pairs(
        left, right, ["key"], ("a", "b"), 1, col("a") < col("b"), gather=True
    )
    assert max_partition_fraction(pairs) < 0.15


def test_gather_mode_colocates_identical_itemsets_in_large_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    items_expr = "explode(array(id % 50, id % 50 + 100)) AS a"
    left = spark.range(1000).selectExpr("0 AS key", "id AS id_student", items_expr)
    right = left.withColumnRenamed("a", "b")
    pairs = join_candidate_pairs(
        left, right, ["key"], ("a", "b"), 1, col("a") < col("b"), gather=True
    )
    assert max_partition_fraction(pairs) < 0.5
    assert pairs.select("a", "b", spark_partition_id()).distinct().count() == 50


@pytest.mark.parametrize("hot_rows", [100, 100_000])
def test_pair_correlation_matches_reference_sql_on_edge_case_cohorts(
    spark, configure, tmp_path, hot_rows
):
    configure({HOT_GROUP_ROWS_SETTING: hot_rows})
    # Students and scores are synthetic. Student 0 is a shared account.
    rng = random.Random(7)
    module_assessments = {
        "large": [0, 1],
        "small": [2, 3, 3],
        "": [2, 3],
        "long": range(4, 20),
        None: [20, 21],
    }
    student_counts = dict.fromkeys([0, 1], 400) | dict.fromkeys(
        [2, 3, 4, 5, 20, 21, None], 12
    )
    tables = {
        "assessment_catalog": [
            {
                "id_assessment": assessment,
                "code_module": module,
                "code_presentation": "2024J",
            }
            for module, assessments in module_assessments.items()
            for assessment in assessments
        ],
        "submissions": [
            {"id_assessment": assessment, "id_student": student, "score": score}
            for assessment in (*range(22), None)
            for student in (*range(student_counts.get(assessment, 1)), None)
            for score in (rng.uniform(0, 100), 20.0, 20.0, None, float("nan"))
        ],
    }
    data_dir = school.write(tables, tmp_path)
    job = assessment_pair_correlation
    result = job(spark, data_dir)
    assert result.count() == 3
    assert_matches_sql(result, get_reference_sql(job), data_dir)


def test_pair_correlation_is_empty_for_empty_input(spark, tmp_path):
    assert assessment_pair_correlation(spark, school.write({}, tmp_path)).isEmpty()


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(900, 950)),
        (700, 700),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(
        find_connected_components(
            spark.createDataFrame(edges, "a int, b int"), "a", "b"
        ),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_correlation_is_numerically_stable_for_low_variance_scores(
    spark, configure, hot_rows
):
    configure({HOT_GROUP_ROWS_SETTING: hot_rows})
    offsets = [list(range(40)), [offset + 9 * (offset % 4) for offset in range(40)]]
    rows = [
        {
            "id_assessment": assessment,
            "id_student": student,
            "score": 66.6666666 + offset / 1e6,
        }
        for assessment, assessment_offsets in enumerate(offsets)
        for student, offset in enumerate(assessment_offsets)
    ]
    catalog = [
        {"id_assessment": a, "code_module": "A", "code_presentation": "B"}
        for a in (0, 1)
    ]
    tables = (("submissions", rows), ("assessment_catalog", catalog))
    (result,) = compute_pairwise_correlations(
        *(school.make_dataframe(spark, *table) for table in tables)
    ).collect()
    assert result.students == 40
    assert result.correlation == pytest.approx(
        statistics.correlation(*offsets), abs=1e-7
    )
