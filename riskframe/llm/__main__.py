import sys

from riskframe.llm.cli import main

sys.exit(main())
