"""CLI entry point for `python -m jobtide` and `spark-submit jobtide/__main__.py`."""

import sys

from jobtide.cli import main

sys.exit(main())
