"""CLI entry point for ``python -m riskframe`` and ``spark-submit riskframe/__main__.py``."""

import sys

from riskframe.cli import main

sys.exit(main())
