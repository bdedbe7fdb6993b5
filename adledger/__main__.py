"""Entry point for `python -m adledger` and `spark-submit`."""

import logging
import sys

from adledger.cli import main

logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
logging.getLogger("adledger").setLevel(logging.INFO)
sys.exit(main())
