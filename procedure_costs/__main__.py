import sys

from procedure_costs.cli import main

sys.exit(main())
