"""Command-line interface: ``python -m foreglass.llm RESULT TABLES OUTPUT`` writes one query's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from foreglass.llm import queries
from foreglass.runtime import scratch_scope
from foreglass.session import build_session

RESULTS = (
    queries.quality_scores,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.jaccard_classes,
    queries.repeated_spans,
    queries.benchmark_contamination,
    queries.pseudonymised_texts,
    queries.license_labels,
    queries.sentence_piece_ids,
    queries.token_offsets,
    queries.embedding_clusters,
    queries.embedding_components,
    queries.shared_prefixes,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, write its result and clean up its scratch data."""
    parser = argparse.ArgumentParser(
        prog="foreglass.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="RESULT")
    for query in RESULTS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "tables", help="a folder with the Parquet tables that the result reads"
        )
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(result=query)
    options = parser.parse_args(argv)
    spark = build_session("foreglass corpus")
    if options.result is queries.pseudonymised_texts:
        queries.require_secret(spark)
    with scratch_scope(spark):
        options.result(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
