"""CLI entry point for `python -m downbeat` and spark-submit."""

import sys

from downbeat.cli import main

sys.exit(main())
