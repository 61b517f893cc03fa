"""CLI entry point for ``python -m casemill`` and ``spark-submit``."""

import sys

from casemill.cli import main

sys.exit(main())
