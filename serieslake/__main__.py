"""Entry point for `python -m serieslake` and for spark-submit."""

import sys

from serieslake.cli import main

sys.exit(main())
