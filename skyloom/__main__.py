import sys

from skyloom.cli import main

sys.exit(main())
