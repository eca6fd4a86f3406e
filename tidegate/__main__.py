"""Entry point for ``python -m tidegate`` and ``spark-submit``."""

import sys

from tidegate.cli import main

sys.exit(main())
