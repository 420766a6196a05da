"""CLI entry point: run ``python -m marquee`` or pass this file to ``spark-submit``."""

import sys

from marquee.cli import main

sys.exit(main())
