"""``python -m pennant``: see ``pennant.cli``."""

import sys

from pennant.cli import main

sys.exit(main())
