"""An exactly-once folder sink for ``foreachBatch``: one committed part per micro-batch.

Structured Streaming replays a micro-batch with the same id and the same data
after a failure. A replayed batch that is already committed is skipped; one that
stopped half way is written anew, and what it left behind is never read.
"""

from __future__ import annotations

from postaudit.sources.committed import CommittedParts


class BatchFolderSink(CommittedParts):
    def __init__(self, base: str):
        super().__init__(base, "batch")
