import sys

from worksledger.cli import main

sys.exit(main())
