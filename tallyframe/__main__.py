"""Entry point of `python -m tallyframe`."""

from tallyframe.cli import main

main()
