"""Run one corpus operator with its production settings: ``python -m viatica.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from viatica.llm import queries
from viatica.session import start_session

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.text_groups,
    queries.vector_groups,
    queries.document_secrets,
    queries.source_mix,
    queries.packed_pieces,
    queries.archived_pages,
)
_OPTIONS = {
    queries.document_secrets: (
        "--ledger",
        "location of the blob ledger, so that later runs scan only what is new",
    ),
    queries.packed_pieces: (
        "--tokenizer-dir",
        "folder of the tokenizer file; by default $TOKENIZER_DIR",
    ),
    queries.archived_pages: (
        "--archive",
        "a new folder in which to keep the WARC files",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viatica.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("location", help="folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        if job in _OPTIONS:
            flag, help_text = _OPTIONS[job]
            subparser.add_argument(flag, help=help_text)
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    job(start_session(), **arguments).write.parquet(output)


if __name__ == "__main__":
    main()
