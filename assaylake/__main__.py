"""CLI entry point for `python -m assaylake` and spark-submit."""

import sys

from assaylake.cli import main

sys.exit(main())
