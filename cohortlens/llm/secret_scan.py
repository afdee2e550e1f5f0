"""Detect credentials and classify them as live or example values by their distinct owner count.

A key found under many unrelated owners was copied from documentation. A key with a single owner is
probably in use. Implemented entirely in Spark SQL; secret values are shuffled only as hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.frames import join_with_auto_broadcast, text_or_empty
from cohortlens.operators.joins import skew_join, unique_column_name
from cohortlens.workspace import materialise_as_parquet

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"


@dataclass(frozen=True)
class SecretPattern:
    """A credential regex. `pattern` has one capture group, the value, which must end the match.

    A value is valid if it has at least `min_length` characters and matches `looks_like`. Matches of
    a `suspicious` pattern are always reported. Other patterns are too broad for that, so a match is
    reported only if it is not an example value and is not contained in another span.
    """

    name: str
    pattern: str
    min_length: int
    looks_like: str = ""
    suspicious: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
    SecretPattern(
        "opaque",
        r"([A-Za-z0-9_-]{24,})",
        24,
        r"^(?=.*[a-z])(?=.*[A-Z])(?=(\D*+\d){3})",
        False,
    ),
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans `text` for secrets and classifies each by its distinct repository and owner counts.

    A value is an `example` with at least `example_owners` owners and `example_repositories`
    repositories, `live` with at most one owner, and `shared` otherwise. `repository` and `owner`
    name the document's provenance columns; nulls in them are excluded from the counts.

    Null text is treated as empty, and texts are scanned in full. Duplicate rows are counted once
    and get the same spans. Rows with a duplicate or null `doc_id` are still scanned independently.
    Other columns are ignored, and empty input produces an empty result.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS

    def spans(self, documents: DataFrame) -> DataFrame:
        """Return one row per finding: `doc_id`, `kind`, `start` and `end` in code points,
        `secret_sha256`, `repositories`, `owners` and `verdict`. `row_key` identifies the input row.

        `start` is the offset of the value. `match_start` is the offset of the full match, which for
        an assignment begins at the key name.
        """
        candidates = materialise_as_parquet(self._candidates(documents))
        secret_counts = candidates.groupBy("secret_sha256").agg(
            count_distinct("repository").alias("repositories"),
            count_distinct("owner").alias("owners"),
        )
        is_example = (col("owners") >= self.example_owners) & (
            col("repositories") >= self.example_repositories
        )
        verdict = (
            when(is_example, EXAMPLE).when(col("owners") <= 1, LIVE).otherwise(SHARED)
        )
        return (
            skew_join(candidates, secret_counts, "secret_sha256")
            .withColumn("verdict", verdict)
            .filter(col("suspicious") | (col("verdict") != EXAMPLE))
            .drop("repository", "owner")
        )

    def by_document(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `findings`, sorted by `match_start` and then by kind."""
        finding = struct(
            "match_start", "kind_rank", "start", "end", "kind", "suspicious", "verdict"
        )
        findings_df = (
            self.spans(documents)
            .groupBy("row_key")
            .agg(_collect_sorted(finding).alias("findings"))
        )
        keys_df = documents.select("doc_id", self._row_key().alias("row_key"))
        empty_array = array().cast(findings_df.schema["findings"].dataType)
        return skew_join(keys_df, findings_df, "row_key", "left").select(
            "doc_id", coalesce("findings", empty_array).alias("findings")
        )

    def redact(
        self,
        documents: DataFrame,
        placeholder: str = "<SECRET>",
        keep_examples: bool = False,
    ) -> DataFrame:
        """Replace every finding in `text` with `placeholder`, preserving all rows and columns.

        A real credential may also be widely copied, so examples are kept only with `keep_examples`.
        Overlapping spans are merged into one placeholder. Texts without findings are unchanged.
        """
        key_col = unique_column_name("row_key", documents)
        spans_col = unique_column_name("cuts", documents)
        span_window = Window.partitionBy("row_key").orderBy("byte_start", "byte_end")
        prev_max_end = F.max("byte_end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        spans_df = materialise_as_parquet(
            self.spans(documents)
            .filter((col("verdict") != EXAMPLE) | lit(not keep_examples))
            .withColumn("kept_from", coalesce(prev_max_end, lit(0)))
            .groupBy(col("row_key").alias(key_col))
            .agg(
                _collect_sorted(struct("byte_start", "byte_end", "kept_from")).alias(
                    spans_col
                )
            )
        )
        n_spans = spans_df.agg(F.sum(size(spans_col))).first()[0] or 0

        def redact_spans(text_bytes: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return substring(text_bytes, start + 1, end - start).cast("string")

            def build_segment(span: Column) -> Column:
                segment = concat(
                    slice_text(span.kept_from, span.byte_start), lit(placeholder)
                )
                return when(span.byte_start >= span.kept_from, segment)

            suffix = slice_text(array_max(col(spans_col).byte_end), length(text_bytes))
            return concat(array_join(transform(spans_col, build_segment), ""), suffix)

        # Bind the bytes to a lambda argument to compute them once; a column is copied on each use.
        redacted = transform(array(col("text").cast("binary")), redact_spans)[0]
        return (
            join_with_auto_broadcast(
                documents.withColumn(key_col, self._row_key()),
                spans_df,
                key_col,
                "left",
                n_spans,
            )
            .withColumn(
                "text", when(col(spans_col).isNull(), col("text")).otherwise(redacted)
            )
            .drop(key_col, spans_col)
        )

    def _row_key(self) -> Column:
        provenance = to_json(
            array(*(col(c).cast("string") for c in (self.repository, self.owner)))
        )
        return concat_ws(":", "doc_id", xxhash64(text_or_empty(), provenance))

    def _matches(self, documents: DataFrame) -> DataFrame:
        """Return every match of every pattern, with the text between it and the previous match."""
        match_structs = [
            struct(
                lit(rank).alias("kind_rank"),
                *(lit(value).alias(field) for field, value in vars(kind).items()),
                regexp_extract_all(text_or_empty(), lit(kind.pattern), 0).alias(
                    "matches"
                ),
            )
            for rank, kind in enumerate(self.kinds)
        ]
        matched_df = documents.select(
            "doc_id",
            text_or_empty().alias("text"),
            col(self.repository).alias("repository"),
            col(self.owner).alias("owner"),
            self._row_key().alias("row_key"),
            inline(array(*match_structs)),
        ).filter(size("matches") > 0)
        gaps = F.slice(split("text", col("pattern")), 1, size("matches"))
        pairs = arrays_zip(col("matches").alias("match"), gaps.alias("gap"))
        return matched_df.select("*", posexplode(pairs).alias("index", "pair"))

    def _candidates(self, documents: DataFrame) -> DataFrame:
        """Return the valid matches. Offsets are cumulative sums of gap and match lengths."""
        value = regexp_extract_all("pair.match", col("pattern"), 1)[0]
        consumed_text = concat("pair.gap", "pair.match")
        is_valid = (length(value) >= col("min_length")) & rlike(
            value, col("looks_like")
        )
        lengths_df = self._matches(documents).select(
            *(
                "row_key",
                "doc_id",
                "repository",
                "owner",
                "kind_rank",
                "suspicious",
                "index",
            ),
            col("name").alias("kind"),
            when(is_valid, sha2(value, 256)).alias("secret_sha256"),
            length("pair.match").alias("match_chars"),
            length(value).alias("value_chars"),
            octet_length(value).alias("value_bytes"),
            length(consumed_text).alias("passed_chars"),
            octet_length(consumed_text).alias("passed_bytes"),
        )
        row_window = Window.partitionBy("row_key")
        cumulative_window = Window.partitionBy("row_key", "kind_rank").orderBy("index")
        end, byte_end = (
            F.sum(c).over(cumulative_window) for c in ("passed_chars", "passed_bytes")
        )
        max_suspicious_end = F.max(when(col("suspicious"), col("end"))).over(
            row_window.orderBy("start")
        )
        return (
            lengths_df.distinct()
            .withColumns({"end": end, "byte_end": byte_end})
            .filter(col("secret_sha256").isNotNull())
            .withColumn("match_start", col("end") - col("match_chars"))
            .withColumn("start", col("end") - col("value_chars"))
            .withColumn("byte_start", col("byte_end") - col("value_bytes"))
            .withColumn(
                "covered", coalesce(max_suspicious_end >= col("end"), lit(False))
            )
            .filter(col("suspicious") | ~col("covered"))
            .select(
                *(
                    "row_key",
                    "doc_id",
                    "repository",
                    "owner",
                    "kind",
                    "kind_rank",
                    "suspicious",
                ),
                *(
                    "start",
                    "end",
                    "byte_start",
                    "byte_end",
                    "secret_sha256",
                    "match_start",
                ),
            )
        )


def _collect_sorted(item: Column) -> Column:
    """Collect one document's items into a sorted array, bounded in size by the document length."""
    return sort_array(collect_list(item))
