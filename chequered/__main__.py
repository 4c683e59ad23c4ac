"""Entry point for ``python -m chequered``."""

from chequered.cli import main

main()
