"""Run a corpus job from the command line: ``python -m tallyroll.llm JOB DATA_DIR OUT_DIR``."""

import sys

from tallyroll import cli
from tallyroll.llm import jobs

sys.exit(cli.main(jobs=cli.discover_jobs([jobs]).values()))
