"""Run one corpus query on a folder of tables and write its result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import get_session

QUERIES = (
    queries.quality_scores,
    queries.line_rule_verdicts,
    queries.toxicity_scores,
    queries.license_notices,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.source_mix,
    queries.token_counts,
    queries.token_round_trip,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the query selected by the subcommand."""
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        name = query.__name__.replace("_", "-")
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        if query in (queries.token_counts, queries.token_round_trip):
            subparser.add_argument("--tokenizer-dir", help="by default, TOKENIZER_DIR")
        if query is queries.token_counts:
            subparser.add_argument(
                "--cache-dir", help="keep the counts here for later runs"
            )

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    query(get_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
