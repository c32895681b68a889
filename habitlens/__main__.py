"""Entry point for ``python -m habitlens`` and ``spark-submit``."""

import sys

from habitlens.cli import main

sys.exit(main())
