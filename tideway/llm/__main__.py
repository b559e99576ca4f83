"""Run a report over a stored corpus, and show or store it."""

import argparse
from collections.abc import Sequence

from tideway.llm.plans import compliance, duplicates, packaging, selection
from tideway.session import build_session

REPORTS = {
    "near-duplicates": duplicates.near_duplicates,
    "repeated-bytes": duplicates.repeated_bytes,
    "repeated-words": duplicates.repeated_words,
    "personal-data": compliance.personal_data,
    "licenses": compliance.licenses,
    "benchmark-leaks": compliance.benchmark_leaks,
    "quality": selection.quality,
    "languages": selection.languages,
    "tokens": packaging.token_round_trip,
    "shards": packaging.shard_manifest,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tideway.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--data", required=True, help="folder of the corpus's tables")
    parser.add_argument("--output", help="new Parquet folder for the whole report")
    args = parser.parse_args(argv)
    report = REPORTS[args.report](build_session(), args.data)
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(truncate=False)


if __name__ == "__main__":
    main()
