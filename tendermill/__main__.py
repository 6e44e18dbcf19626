import sys

from tendermill.cli import main

sys.exit(main())
