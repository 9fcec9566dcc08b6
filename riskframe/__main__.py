"""``python -m riskframe``: run one job from the command line."""

from riskframe.cli import main

main()
