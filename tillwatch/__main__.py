"""CLI entry point for ``python -m tillwatch`` and ``spark-submit``."""

import sys

from tillwatch.cli import main

sys.exit(main())
