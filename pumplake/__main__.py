"""CLI entry point, for ``python -m pumplake`` or as the script passed to spark-submit."""

import sys

from pumplake.cli import main

if __name__ == "__main__":
    sys.exit(main())
