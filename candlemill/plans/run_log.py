"""Track the completed stages of a run."""

import logging
import time
from collections.abc import Callable
from datetime import datetime
from itertools import takewhile

from candlemill.warehouse import EmptyBatchError, Warehouse
from candlemill.warehouse.journal import Journal
from candlemill.warehouse.progress import format_run_label

log = logging.getLogger(__name__)


class RunLog:
    """Executes the stages of the run at `run_ts` and records each completed stage.

    With `resume`, stages completed by an earlier attempt of the same run are skipped. A failed stage
    is retried once after `retry_wait` seconds; all stages are idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_ts: datetime,
        *,
        resume: bool = False,
        retry_wait: float = 0.0,
    ):
        self._journal = Journal(
            warehouse.files, f"{warehouse.root}/_runs/{format_run_label(run_ts)}"
        )
        self._resume = resume
        self._retry_wait = retry_wait

    def finished_stages(self) -> list[str]:
        _, record = self._journal.read()
        return record.get("stages", [])

    def status(self) -> str | None:
        """Return `succeeded` or `failed`, or None if the run has not completed."""
        _, record = self._journal.read()
        return record.get("status")

    def run(self, stage: str, action: Callable[[], object]) -> None:
        """Run `action` as the named stage. Empty input is not a transient error, so it is not retried."""
        if self._resume and stage in self.finished_stages():
            log.info("stage %s is finished already", stage)
            return
        try:
            action()
        except EmptyBatchError:
            raise
        except Exception:
            log.exception(
                "stage %s failed; trying once more in %s seconds",
                stage,
                self._retry_wait,
            )
            time.sleep(self._retry_wait)
            action()
        # Invalidate downstream stages, which were built on this stage's previous output.
        self._note(
            stages=[
                *takewhile(lambda name: name != stage, self.finished_stages()),
                stage,
            ],
            status=None,
        )
        log.info("stage %s finished", stage)

    def conclude(self, succeeded: bool) -> None:
        """Record the run's final status."""
        self._note(status="succeeded" if succeeded else "failed")

    def _note(self, **updates: object) -> None:
        version, record = self._journal.read()
        self._journal.write(version, {**record, **updates})
