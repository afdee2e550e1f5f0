"""Update the mean-score report incrementally from new submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from cohortlens.operators.joins import skew_join
from cohortlens.reports import standard
from cohortlens.schemas import ENROLMENT_KEY, STUDENT_ID
from cohortlens.sinks.stored import KeyedTable
from cohortlens.sources.folders import Folder

_TOTAL_COLUMNS = ("score_sum", "scored", "assessed")


class IncrementalMeanScores:
    """Running totals per student and the report derived from them, stored in `folder`.

    Each batch upserts totals and report rows only for the students it contains. If enrolments have
    changed since the previous batch, the report is fully rebuilt from the totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = KeyedTable(spark, f"{folder}/score_totals", [STUDENT_ID])
        self._report = KeyedTable(spark, f"{folder}/mean_scores", ENROLMENT_KEY)
        self._digests = Folder(spark, f"{folder}/enrolment_digests")

    def apply(
        self, batch_id: int, submissions: DataFrame, enrolments: DataFrame
    ) -> bool:
        """Apply a batch, or return False if already applied. IDs must be consecutive from 1.

        Each table records the batch ID with its commit, so an interrupted update is safe to retry.
        """
        if self._report.includes(batch_id):
            return False
        if batch_id != 1 and not self._report.includes(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id - 1} must be applied before batch {batch_id}"
            )
        totals = standard.score_totals(submissions).withColumn(
            "last_batch", lit(batch_id)
        )
        if batch_id != 1:
            previous_totals = self._totals.read().select(
                STUDENT_ID, struct(*_TOTAL_COLUMNS).alias("earlier")
            )
            totals = totals.join(previous_totals, STUDENT_ID, "left").withColumns(
                {
                    name: col(name) + coalesce(f"earlier.{name}", lit(0))
                    for name in _TOTAL_COLUMNS
                }
            )
        self._totals.upsert(totals.drop("earlier"), batch_id)
        self._update_report(batch_id, enrolments)
        return True

    def read(self) -> DataFrame:
        """Return the report, with the `last_batch` that contributed a score to each row."""
        return self._report.read()

    def _update_report(self, batch_id: int, enrolments: DataFrame) -> None:
        digest = _digest(enrolments)
        previous_digest_file = f"{batch_id - 1}.json"
        totals = self._totals.read()
        write = self._report.replace
        if (
            self._digests.has(previous_digest_file)
            and self._digests.read_record(previous_digest_file) == digest
        ):
            totals = totals.filter(col("last_batch") == batch_id)
            write = self._report.upsert
            enrolments = skew_join(
                enrolments, totals.select(STUDENT_ID), STUDENT_ID, "left_semi"
            )
        enrolment_counts = standard.count_enrolment_rows(enrolments)
        write(
            standard.compute_means_from_totals(totals, enrolment_counts, "last_batch"),
            batch_id,
        )
        # Write the digest last: if the job fails just before this, the next batch does a full rebuild.
        self._digests.write_record(f"{batch_id}.json", digest)


def _digest(enrolments: DataFrame) -> dict[str, str]:
    """Return an order-independent checksum of the enrolment keys, including duplicates."""
    row_hash = xxhash64(to_json(struct(*ENROLMENT_KEY))).cast("decimal(38, 0)")
    return {"sum_of_hashes": str(enrolments.agg(F.sum(row_hash)).first()[0])}
