"""Apply one training-data operator to a data folder, and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from nightmiles.llm import queries
from nightmiles.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.personal_data,
    queries.chat_examples,
    queries.huffman_token_files,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m nightmiles.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        help_text = query.__doc__.replace("%", "%%")
        cmd = commands.add_parser(query.__name__, help=help_text)
        cmd.set_defaults(query=query)
        cmd.add_argument(
            "--source", required=True, help="data folder that holds the text tables"
        )
        cmd.add_argument("--save", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.save)


if __name__ == "__main__":
    main()
