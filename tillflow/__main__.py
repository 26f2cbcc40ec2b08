"""CLI entry point for ``python -m tillflow`` and ``spark-submit``."""

import sys

from tillflow.cli import main

sys.exit(main())
