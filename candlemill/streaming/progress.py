"""Progress logging for streaming queries."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Listener that logs query start, query termination and the duration of each micro-batch."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        log.info("batch %s took %s ms", progress.batchId, progress.batchDuration)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("stream %s ended", event.id)
