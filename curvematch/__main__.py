"""Entry point for `python -m curvematch` and `spark-submit`."""

import sys

from curvematch.cli import main

if __name__ == "__main__":
    sys.exit(main())
