"""Entry point for ``python -m terrace`` and ``spark-submit``."""

from terrace.cli import main

raise SystemExit(main())
