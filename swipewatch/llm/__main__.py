"""Run a corpus job from the command line: ``python -m swipewatch.llm JOB DATA_DIR``."""

from swipewatch import cli
from swipewatch.llm import jobs

cli.main(functions=cli.discover_jobs([jobs]).values())
