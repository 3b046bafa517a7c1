"""Entry point for ``python -m fluxweave``."""

from fluxweave.cli import main

main()
