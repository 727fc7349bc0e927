"""``python -m streamtally`` runs the command line (see :mod:`streamtally.cli`)."""

from streamtally.cli import main

raise SystemExit(main())
