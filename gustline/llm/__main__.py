"""`python -m gustline.llm <query> <folder> <output>` applies one corpus operator and writes its result."""

import argparse

from gustline.llm import queries
from gustline.session import build_session

QUERIES = (
    queries.page_texts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.near_duplicates,
    queries.texts_without_repeats,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.document_shards,
    queries.document_fingerprints,
    queries.conversation_prefixes,
    queries.benchmark_matches,
)


def main() -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m gustline.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("folder", help="folder of the Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
