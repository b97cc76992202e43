"""Streaming ingestion of landed files, each accepted or rejected whole.

Lines of landed files stream in (a file source over the landing folder);
the lines of one file may be split over several micro-batches.  Each
micro-batch only checks its lines one by one and appends them, keyed by the
batch id, to a checked-lines log; the query checkpoint records progress, so
each line is processed exactly once across restarts.  Whether a file is
accepted depends on all of its lines, so it is decided when the log is read:
a file is accepted only if its header is right and none of its lines has a
problem, however its lines were spread over batches.  Because lines arrive
in received_at order, files older than the newest received_at are complete;
the newest file is published too once the stream has drained its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.session import path_exists
from shopscope.sources.landing import IngestResult, FileKind, check_lines, decide_files
from shopscope.sources.schemas import LANDING_LINES


def _sink(target: str, kind: FileKind):
    base = target.rstrip("/")

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        check_lines(lines, kind).write.mode("overwrite").parquet(f"{base}/checked/batch_id={batch_id}")

    return write_batch


def start_landing_stream(spark: SparkSession, source: str, target: str, checkpoint: str, kind: FileKind,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start checking landed lines from the files in ``source`` into ``target``."""
    reader = spark.readStream.schema(LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source)
    writer = lines.writeStream.foreachBatch(_sink(target, kind)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_result(spark: SparkSession, target: str, kind: FileKind, drained: bool = True) -> IngestResult:
    """Accepted rows, quarantine and rejected files from the checked-lines log.

    With ``drained`` False, the files with the newest received_at are held
    back, as more of their lines may still arrive.
    """
    path = f"{target.rstrip('/')}/checked"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no checked lines at {path}")
    checked = spark.read.parquet(path).drop("batch_id")
    if not drained:
        newest = checked.agg(F.max("received_at")).scalar()
        checked = checked.where(F.col("received_at") < newest)
    return decide_files(checked, kind)
