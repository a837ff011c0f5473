import sys

from hazegrid.cli import main

sys.exit(main())
