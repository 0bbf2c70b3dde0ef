"""CLI entry point for the corpus operators: ``python -m millrace.llm JOB ...``."""

import sys

from millrace.cli import main
from millrace.llm.commands import COMMANDS

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
