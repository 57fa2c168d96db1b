"""CLI entry point for ``python -m starmill``."""

import sys

from starmill.cli import main

sys.exit(main())
