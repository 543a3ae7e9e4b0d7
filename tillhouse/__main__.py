"""Command-line entry point: `python -m tillhouse`."""

import sys

from tillhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
