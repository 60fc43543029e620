"""Entry point for ``python -m lakeweir`` and for ``spark-submit``."""

import sys

from lakeweir.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
