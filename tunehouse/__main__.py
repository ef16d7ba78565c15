"""CLI entry point for ``python -m tunehouse`` and ``spark-submit``."""

import sys

from tunehouse.cli import main

sys.exit(main())
