"""Run the command line: ``python -m depotlens --help``."""

from depotlens.cli import main

main()
