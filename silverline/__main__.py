import sys

from silverline.cli import main

sys.exit(main())
