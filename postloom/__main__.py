import sys

from postloom.cli import main

sys.exit(main())
