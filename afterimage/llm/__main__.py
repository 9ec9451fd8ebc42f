"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from afterimage.llm import queries
from afterimage.session import build_session

_QUERIES = [
    queries.document_languages,
    queries.document_quality,
    queries.exact_duplicates,
    queries.similar_documents,
    queries.document_link_counts,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.token_index,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser("afterimage.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder with documents.parquet and its companions",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
