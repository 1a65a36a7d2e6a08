import sys

from tsrisk.cli import main

sys.exit(main())
