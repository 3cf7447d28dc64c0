"""CLI entry point for ``python -m pitchmart`` and ``spark-submit``."""

import sys

from pitchmart.cli import main

sys.exit(main())
