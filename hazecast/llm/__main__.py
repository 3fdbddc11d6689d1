"""``python -m hazecast.llm NAME --input FOLDER [--to FOLDER]`` runs one of the corpus queries."""

import argparse

from hazecast.llm import queries
from hazecast.session import build_session

QUERIES = (
    queries.deduplicated_lines,
    queries.token_stream_index,
    queries.archived_pages,
    queries.repetition_verdicts,
    queries.benchmark_contamination,
    queries.pseudonymised_texts,
    queries.source_mix,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.language_predictions,
)


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="hazecast.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument("name", choices=list(queries_by_name))
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument(
        "--to",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](build_session(), args.input)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show()


if __name__ == "__main__":
    main()
