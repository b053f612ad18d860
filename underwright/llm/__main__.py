"""Entry point for ``python -m underwright.llm``, with one subcommand per corpus job."""

import argparse
import sys

from underwright import cli
from underwright.llm import jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m underwright.llm", description="Training-corpus jobs on Spark."
    )
    cli.add_job_commands(
        parser.add_subparsers(required=True, metavar="COMMAND").add_parser,
        cli.discover_jobs([jobs]),
    )
    return parser


if __name__ == "__main__":
    sys.exit(cli.main(parser=build_parser()))
