import sys

from loadloom.cli import main

sys.exit(main())
