"""CLI entry point for `python -m firmlake` and `spark-submit`."""

import sys

from firmlake.cli import main

sys.exit(main())
