"""Entry point for ``python -m lousa`` and for ``spark-submit``."""

import sys

from lousa.cli import main

sys.exit(main())
