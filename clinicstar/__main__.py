"""Entry point for ``python -m clinicstar`` and for ``spark-submit``."""

import sys

from clinicstar.cli import main

sys.exit(main())
