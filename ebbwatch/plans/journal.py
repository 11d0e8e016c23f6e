"""Stage tracking that lets an interrupted multi-stage job resume."""

import logging
from collections.abc import Callable

from ebbwatch.sources.folders import Folder

log = logging.getLogger(__name__)


class StageJournal:
    """Records the output run ID of each completed stage.

    Each entry is an empty marker file named ``<stage>=<run id>``, which rules out partial writes.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def once(self, stage: str, run_stage: Callable[[], str]) -> str:
        """Return the stage's run ID, calling ``run_stage`` only if the stage has not completed."""
        for entry in self.folder.names():
            completed_stage, _, run_id = entry.partition("=")
            if completed_stage == stage:
                log.info("Stage %s is already done, as run %s", stage, run_id)
                return run_id
        run_id = run_stage()
        self.folder.write_text(f"{stage}={run_id}", "")
        return run_id
