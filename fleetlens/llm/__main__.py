"""The command line: ``python -m fleetlens.llm JOB DATA_DIR [options]``."""

from fleetlens.cli import main
from fleetlens.llm.jobs import REPORTS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in REPORTS})
