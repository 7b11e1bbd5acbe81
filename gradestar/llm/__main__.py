"""Command-line entry point for the corpus queries: ``python -m gradestar.llm --help``."""

from collections.abc import Sequence

from gradestar import cli
from gradestar.llm import queries

JOBS = (
    queries.page_main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.packed_sequences,
    queries.document_shards,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, JOBS, "Spark jobs that prepare a text corpus for training.")


if __name__ == "__main__":
    main()
