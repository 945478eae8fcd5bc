import sys

from settlekit.cli import main

sys.exit(main())
