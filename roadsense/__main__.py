"""``python -m roadsense``: the command line of roadsense.cli."""

import sys

from roadsense.cli import main

sys.exit(main())
