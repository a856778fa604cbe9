import sys

from ledgerloom.llm.cli import main

sys.exit(main())
