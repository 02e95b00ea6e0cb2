"""``python -m gridtarn.llm <query> <data folder> <output>``: run a standard query and write its result to a table."""

import argparse
import inspect
from collections.abc import Sequence

from gridtarn.llm import queries
from gridtarn.session import build_session
from gridtarn.sources.tables import Table

_QUERIES = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.highest_inner_products,
    queries.nearest_neighbours,
    queries.source_mix,
    queries.packed_pieces,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "gridtarn.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(metavar="query", required=True)
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        command.add_argument(
            "data_dir", help="the folder with documents, labels, embeddings and pages"
        )
        command.add_argument("output", help="the table to write or replace")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"gridtarn {args.query.__name__}")
    Table(spark, args.output).replace(args.query(spark, args.data_dir))


if __name__ == "__main__":
    main()
