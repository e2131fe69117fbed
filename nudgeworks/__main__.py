"""Entry point for `python -m nudgeworks` and spark-submit."""

import sys

from nudgeworks.cli import main

sys.exit(main())
