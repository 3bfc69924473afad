"""Command-line entry point: `python -m feedsift --help`."""

from feedsift.cli import main

main()
