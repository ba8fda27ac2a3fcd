"""Command-line interface. See ``python -m ballotry --help``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from ballotry.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark starts only if the command needs it."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ballotry").setLevel(logging.INFO)
    args.command(args)
