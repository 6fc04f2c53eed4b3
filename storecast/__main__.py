import sys

from storecast.cli import main

sys.exit(main())
