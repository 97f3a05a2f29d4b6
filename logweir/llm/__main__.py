"""Apply a corpus operator to the documents in a data directory."""

from argparse import ArgumentParser
from collections.abc import Sequence

from logweir.llm import queries
from logweir.session import create_session

REPORTS = {
    "copies": queries.exact_copies,
    "mix": queries.source_mix,
    "near-copies": queries.near_copies,
    "pseudonyms": queries.pseudonymised_texts,
    "quality": queries.quality_scores,
    "repeats": queries.repeated_passages,
    "shards": queries.balanced_shards,
    "tokens": queries.token_round_trip,
    "toxicity": queries.toxicity_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report to Parquet, with one row per document."""
    parser = ArgumentParser(prog="python -m logweir.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    REPORTS[args.report](create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
