"""Run a training-data job from the command line."""

from driftline.cli import main
from driftline.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, name="python -m driftline.llm")
