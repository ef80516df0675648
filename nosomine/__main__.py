"""Run ``python -m nosomine --help`` for the list of jobs."""

from nosomine.cli import main

main()
