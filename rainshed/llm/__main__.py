"""Command-line interface for the corpus jobs: ``python -m rainshed.llm NAME --snapshot FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rainshed.llm import queries
from rainshed.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.archived_pages,
        queries.predicted_languages,
        queries.repetition_verdicts,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.near_duplicate_classes,
        queries.similar_documents,
        queries.source_mix,
        queries.packed_pieces,
        queries.training_order_index,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either show its first rows or write the full result to Parquet."""
    parser = ArgumentParser(
        prog="python -m rainshed.llm", description="Run a ready-made job on a corpus."
    )
    parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--snapshot",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    parser.add_argument("--output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    result = JOBS[args.name](
        SparkSession.getActiveSession() or build_session(f"rainshed {args.name}"),
        args.snapshot,
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=100)


if __name__ == "__main__":
    main()
