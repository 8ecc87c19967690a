"""Entry point for ``python -m sluice`` and spark-submit."""

import sys

from sluice.cli import main

sys.exit(main())
