"""Entry point for ``python -m earshot``; see :mod:`earshot.cli`."""

from earshot.cli import main

main()
