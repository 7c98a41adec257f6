"""Command-line entry point. See `python -m civiclake --help`."""

import sys

from civiclake.cli import main

sys.exit(main())
