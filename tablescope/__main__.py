"""Entry point for `python -m tablescope` and `spark-submit`."""

from tablescope.cli import main

raise SystemExit(main())
