import sys

from viatica.cli import main

sys.exit(main())
