"""Entry point for ``python -m ridemart`` and for ``spark-submit``."""

import sys

from ridemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
