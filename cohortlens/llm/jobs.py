"""Jobs that run the corpus operators on a directory of Parquet tables.

The directory contains `documents`, `labels`, `benchmark`, `embeddings`, `pages` and `conversations`.
Each job reads only the tables it needs. Jobs that write files take an `output_dir`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cohortlens.llm.alignment import TokenAlignment
from cohortlens.llm.chat import ChatTemplate
from cohortlens.llm.contamination import Decontaminator
from cohortlens.llm.frames import (
    is_held_out,
    join_with_auto_broadcast,
    read_table,
    text_or_empty,
)
from cohortlens.llm.grid import whiten_quantized_embeddings
from cohortlens.llm.near_duplicates import NearDuplicateDetector
from cohortlens.llm.neighbours import HilbertKnnSearch
from cohortlens.llm.packing import SequencePacker
from cohortlens.llm.ppm import LanguageModel
from cohortlens.llm.secret_scan import LIVE, SecretScanner
from cohortlens.llm.sharding import SHARD_BYTES, write_shards
from cohortlens.llm.toxicity import THRESHOLD, ToxicityModel
from cohortlens.llm.url_filter import ALLOW, BLOCK, UrlFilter
from cohortlens.llm.warc import build_page_index, read_warc, write_warc
from cohortlens.workspace import resolve_output_folder

QUERY_ID_MODULUS = 50
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
MAX_PADDING = 16
CHAT_LOSS_TOKENS = 1024
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
WHITENED_COMPONENTS = 4
# Default URL filter rules, as (verdict, host, path) tuples.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, id_modulus: int = QUERY_ID_MODULUS
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ID is divisible by `id_modulus`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return HilbertKnnSearch().nearest(
        embeddings, embeddings.filter(col("vec_id") % id_modulus == 0)
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template, then parse the text back and summarise it."""
    template = ChatTemplate()
    return template.read_back(template.segments(turns))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out a third of the labels for evaluation."""
    return ToxicityModel.train(documents, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    scored_df = documents.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        model.score().alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as `kind:start:end` spans, along with those that look live.

    Each document is treated as a repository and its source as the owner. `base_sha256` hashes the
    spans detected by pattern alone; `spans` also includes those detected through ownership. A span
    covers the full match, so an assignment's span starts at the variable name.
    """
    findings = col("findings")

    def format_spans(items: Column) -> Column:
        return array_join(
            transform(items, lambda f: concat_ws(":", f.kind, f.match_start, f.end)),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(findings, lambda f: f.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return (
        SecretScanner()
        .by_document(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *map(count_findings, ("assign", "access", "hex")),
            sha2(format_spans(F.filter(findings, lambda f: f.suspicious)), 256).alias(
                "base_sha256"
            ),
            format_spans(findings).alias("spans"),
            array_join(findings.verdict, ",").alias("verdicts"),
            format_spans(F.filter(findings, lambda f: f.verdict == LIVE)).alias(
                "live_spans"
            ),
        )
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, then read and index them."""
    files = write_warc(
        read_table(spark, data_dir, "pages"), resolve_output_folder(spark, output_dir)
    )
    return build_page_index(read_warc(files))


def document_shards(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = SHARD_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to size-limited shards and return each document's shard assignment."""
    documents = read_table(spark, data_dir, "documents")
    shards, manifest = write_shards(
        documents, resolve_output_folder(spark, output_dir), max_bytes
    )
    assignments = shards.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("text_bytes"),
        "shard",
    )
    shard_sizes = manifest.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    return join_with_auto_broadcast(assignments, shard_sizes, "shard").select(
        "doc_id", "text_bytes", *shard_sizes.columns
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with their edit distance."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return (
        Decontaminator()
        .matches(documents, benchmark)
        .withColumn("contaminated", lit(True))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on four fifths of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return (
        NearDuplicateDetector()
        .classes(read_table(spark, data_dir, "documents"))
        .drop("n_rows")
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    packer = SequencePacker(max_padding=MAX_PADDING)
    return packer.pack_documents(documents, tokenizer_file, END_OF_DOCUMENT_ID)


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ID checksum."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def chat_packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_loss_tokens: int = CHAT_LOSS_TOKENS,
) -> DataFrame:
    """Return each formatted conversation's position in sequences packed under a loss-token limit."""
    segments = ChatTemplate().segments(read_table(spark, data_dir, "conversations"))
    packer = SequencePacker(max_loss_tokens=max_loss_tokens)
    packed_df = packer.pack_chats(
        segments, _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    )
    checksums = {f"{name}_crc32": crc32(name) for name in ("ids", "loss_mask")}
    return packed_df.withColumns(checksums).drop("ids", "loss_mask")


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Whiten each embedding using the top principal components of the deduplicated embeddings."""
    return whiten_quantized_embeddings(
        read_table(spark, data_dir, "embeddings"), n_components
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return whether each page is allowed or blocked, by a direct rule match or through an alias."""
    return UrlFilter.of(spark, rules).judge(read_table(spark, data_dir, "pages"))


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens from two tokenizers and score how common its alignment links are."""
    tokenizer_files = (
        _resolve_tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZER_FILES
    )
    return TokenAlignment(
        read_table(spark, data_dir, "documents"), *tokenizer_files
    ).by_document()


def _resolve_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
