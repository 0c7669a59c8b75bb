import re
from pathlib import Path

from roadtally.cli import streams, upkeep

REPO_ROOT = Path(__file__).parents[1]


def test_readme_lists_every_job():
    readme = (REPO_ROOT / "README.md").read_text()
    assert [
        job for job in (*upkeep.JOBS, *streams.JOBS) if f"`{job}`" not in readme
    ] == []
