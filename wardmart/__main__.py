import sys

from wardmart.cli import main

sys.exit(main())
