"""``python -m ledgerlake``: see :mod:`ledgerlake.cli`."""

from ledgerlake.cli import main

raise SystemExit(main())
