import sys

from loadloom.llm.cli import main

sys.exit(main())
