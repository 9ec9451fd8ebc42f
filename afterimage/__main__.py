"""CLI entry point: run `python -m afterimage`, or pass this file to `spark-submit`."""

from afterimage.cli import main

main()
