"""Entry point for ``python -m palimpsest`` and spark-submit."""

import sys

from palimpsest.cli import main

sys.exit(main())
