"""Entry point for the corpus commands, run with `python -m tablescope.llm` or `spark-submit`."""

from tablescope.cli import main
from tablescope.llm.commands import COMMANDS

raise SystemExit(main(commands=COMMANDS))
