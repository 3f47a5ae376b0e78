"""Predefined corpus jobs, each applying one operator to a full snapshot table."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, sha1

from rainshed.llm import near_duplicates
from rainshed.llm.archive import read_archive, write_archive
from rainshed.llm.katz import fit_katz
from rainshed.llm.language import fit_language_model
from rainshed.llm.minhash import MinHash
from rainshed.llm.mixing import mix_sources, prose_ratio, word_count
from rainshed.llm.packing import Shards, split_into_pieces, pack_pieces
from rainshed.llm.repetition import apply_quality_rules
from rainshed.llm.search import search
from rainshed.llm.staging import Workspace
from rainshed.llm.tokens import TokenEncoder
from rainshed.llm.toxicity import fit_lexicon
from rainshed.llm.training_order import write_training_order
from rainshed.llm.warc import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    header_field,
    build_page_records,
)
from rainshed.operators.joins import join_lookup
from rainshed.parallel import leaves_cores_idle, spread
from rainshed.sources.scratch import materialize, create_scratch_folder
from rainshed.sources.storage import join

END_ID = 2
SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3
# Source weights cycle through 5, 2 and 1. The mix targets 1.5x the corpus size, with at most two epochs per source.
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_epochs": 2}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table from a snapshot, with all its columns."""
    return spark.read.parquet(join(data_dir, f"{table_name}.parquet"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has too few input splits to use most cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return spread(documents, "doc_id") if leaves_cores_idle(documents) else documents


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the archive back and return the record metadata."""
    archive_dir = create_scratch_folder(spark, "archive")
    write_archive(
        build_page_records(
            read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        archive_dir,
    )
    return read_archive(spark, archive_dir).select(
        header_field(PAGE_ID).cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        header_field(REFERS_TO_PAGE_ID).cast("bigint").alias("refers_to"),
        lower(F.hex("address")).alias("payload_address"),
    )


def training_order_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary shards and return their sequence index."""
    output_dir = create_scratch_folder(spark, "shards")
    encoder = TokenEncoder(spark, END_ID)
    return write_training_order(
        _documents(spark, data_dir), output_dir, encoder, key="epoch 1"
    ).index(spark)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% shingle Jaccard similarity, marking each cluster's lowest id as kept."""
    return near_duplicates.cluster_near_duplicates(
        _documents(spark, data_dir), MinHash(percent=85, band_rows=7)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it passes the quality rules."""
    return apply_quality_rules(
        _documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix, weighting the sample by prose ratio."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_stats = materialize(
        documents.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            prose_ratio().alias("quality"),
        )
    )
    mixed = mix_sources(
        doc_stats, size=col("size"), quality=col("quality"), **MIX_CONFIG
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "quality",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but a 25% holdout."""
    documents = _documents(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return model.identify(
        documents.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to sequences with best-fit packing. Checksums are shuffled instead of the tokens."""
    documents = _documents(spark, data_dir)
    pieces = split_into_pieces(documents, TokenEncoder(spark, END_ID), SEQUENCE_TOKENS)
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksums, SEQUENCE_TOKENS, Shards.sized_for(documents))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity lexicon trained on the labels outside a 25% holdout."""
    documents = _documents(spark, data_dir).select(
        "doc_id", _is_in_fold(2, 4).alias("held_out"), "text"
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_in_fold(2, 4))
        .select("doc_id", "toxic")
    )
    scored = fit_lexicon(join_lookup(documents, labels, ["doc_id"])).score(documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "score", predicted, "n_words", "n_hits", "hit_weight"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus for each document whose id is divisible by 100."""
    documents = _documents(spark, data_dir)
    return search(
        documents,
        documents.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model trained on all but a 10% holdout."""
    documents = _documents(spark, data_dir)
    held_out = _is_in_fold(0, 10)
    with Workspace(spark, "language-model") as workspace:
        model = fit_katz(
            documents.filter(~held_out), workspace.new_path(), keep_scores=True
        )
        # Rows with a null id belong to no fold, so they were also excluded from training.
        unseen_scores = model.score(documents.filter(held_out | held_out.isNull()))
        scores = materialize(model.training_scores(spark)).unionByName(unseen_scores)
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
