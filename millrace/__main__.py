"""CLI entry point for ``python -m millrace`` and ``spark-submit``."""

import sys

from millrace.cli import main

sys.exit(main())
