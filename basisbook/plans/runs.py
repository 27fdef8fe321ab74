"""Run resumable multi-stage jobs."""

import logging
import re
from collections.abc import Callable, Mapping

from basisbook.sources.store import Store

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]


def run_stages(store: Store, stages: Stages, run_id: str | None = None) -> None:
    """Run the stages in order, skipping those already completed under the same `run_id`.

    Stages are idempotent, so skipping is only an optimization.
    """
    if run_id is not None and not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(
            f"A run id is made of letters, digits, '_', '-' and '.', not {run_id!r}"
        )
    for name, stage in stages.items():
        marker = f"_runs/{run_id}/{name}.done"
        if run_id and store.folder.exists(marker):
            log.info("Skipping %s, which run %s has finished", name, run_id)
            continue
        log.info("Starting %s", name)
        stage()
        if run_id:
            store.folder.publish_text(marker, "")
