"""``python -m fleetstats``: see ``fleetstats.cli``."""

import sys

from fleetstats.cli import main

sys.exit(main())
