import sys

from gridtarn.cli import main

sys.exit(main())
