"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are written as Parquet to shared storage and
read back, so executor loss never triggers recomputation of an earlier stage. All stages except the last
preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from rainshed.llm.language import fit_language_model
from rainshed.llm.mixing import mix_sources, prose_ratio, explode_copies, word_count
from rainshed.llm.near_duplicates import drop_near_duplicates
from rainshed.llm.packing import Shards, split_into_pieces, pack_pieces
from rainshed.llm.queries import END_ID, MIX_CONFIG, SEQUENCE_TOKENS, read_corpus_table
from rainshed.llm.repetition import apply_quality_rules
from rainshed.llm.staging import Workspace, write_table
from rainshed.llm.tokens import TokenEncoder
from rainshed.session import build_session
from rainshed.sources.scratch import create_scratch_folder
from rainshed.sources.storage import join

MIN_LANGUAGE_SCORE = 0.65
# Text that even the best-matching language model cannot compress is treated as an unknown language.
MAX_BITS_PER_BYTE = 8


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so derived columns cannot overwrite the input."""
    return docs.select(struct("*").alias("document"), *columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and keep all documents identified with high confidence.

    Texts that are null or contain no letters are dropped. If no document has a ``lang``, there is no training
    data and all other texts are kept. A document's own label, null or not, is ignored when classifying it, and
    duplicate rows get the same result.
    """
    model = fit_language_model(docs)
    if not model.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = model.identify(_select_with_row_struct(docs, "text"))
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return predictions.filter(is_confident).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, short, repetitive or symbol-heavy texts. Duplicate rows get the same result."""
    return (
        apply_quality_rules(_select_with_row_struct(docs, "text"))
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 80%), keeping one row per group by lowest ``doc_id``.

    Rows with no words or no ID are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the target source weights, returning each document zero, one or two times.

    A null source is treated as a separate source, null text has no size, and duplicate rows are sampled together.
    """
    mixed = mix_sources(
        _select_with_row_struct(docs, "doc_id", "source", "text"),
        size=word_count(),
        quality=prose_ratio(),
        **MIX_CONFIG
    )
    return explode_copies(mixed.select("document", "copies")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its pieces with their ``ids`` and sequence positions.

    Null or empty text is encoded as just the end token.
    """
    pieces = split_into_pieces(docs, TokenEncoder(spark, END_ID), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
        Shards.sized_for(docs),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run all stages on a snapshot's ``documents`` table and return the written result.

    Output goes to the new directory ``output_path``, or by default to a scratch directory kept until the application ends.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.stage(stage(spark, docs, data_dir))
        return write_table(
            final_stage(spark, docs, data_dir),
            output_path or join(create_scratch_folder(spark, "sequences"), "pieces"),
        )


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "--snapshot", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.snapshot, arguments.output)
