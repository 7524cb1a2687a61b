"""``python -m tradeflow``: run a named job (see ``tradeflow.cli``)."""

import sys

from tradeflow.cli import main

sys.exit(main())
