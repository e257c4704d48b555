"""``python -m trug.llm JOB DATA_DIR`` runs one corpus job."""

from trug.cli import main
from trug.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
