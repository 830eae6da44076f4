"""``python -m tallyline``: the command line."""

import sys

from tallyline.cli import main

sys.exit(main())
