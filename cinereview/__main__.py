import sys

from cinereview.cli import main

sys.exit(main())
