"""Entry point for ``python -m funnelworks`` and ``spark-submit``."""

from funnelworks.cli import main

raise SystemExit(main())
