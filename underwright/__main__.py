"""Entry point for ``python -m underwright``."""

import sys

from underwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
