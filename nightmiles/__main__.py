"""Entry point for ``python -m nightmiles`` and ``spark-submit``."""

import sys

from nightmiles.cli import main

sys.exit(main())
