"""Running a streaming query to the end of its available input.

Jobs here are micro-batch queries whose progress lives in ``checkpointLocation``; running
one with ``availableNow`` processes everything present at start (in batches bounded by the
source's rate options) and stops. Run it again on the same checkpoint and it resumes after
the last committed batch, so a stopped or failed run loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint`` with an available-now trigger and wait for it."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    return q


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output. Writing it with overwrite makes a replayed
    batch replace, not duplicate, its rows."""
    return f"{root.rstrip('/')}/batch_id={batch_id:010d}"
