import sys

from boardpress.cli import main

sys.exit(main())
