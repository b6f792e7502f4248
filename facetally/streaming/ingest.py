"""Streaming ingest: storage notices arrive continuously and become image rows and messages.

Notices may arrive in any order, late by any time and more than once. Each micro-batch is made
distinct and stripped of the notices that earlier batches took. The new ones are reduced to object
versions, joined with all detector responses known by then, and written three ways:
image rows, one JSON face message per face, and the quarantine of versions without an 'OK'
response. Every output of batch ``n`` lives in its own ``batch_id=n`` folder, so a batch
replayed after a restart from the checkpoint replaces its earlier attempt: nothing is lost or
written twice. Readers see a batch once it is committed, all its outputs at once. Should a version get a second notice in a later batch, readers see what was
stored for the earliest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetally.operators import ingest as G
from facetally.operators.images import faces_from_image_rows
from facetally.operators.messages import encode_faces
from facetally.schemas import UPLOAD_NOTICE
from facetally.sinks.commits import commit, committed, last_commit, open_commits
from facetally.sinks.writers import check_required, write_batch
from facetally.sources.tables import read_stream
from facetally.streaming.redelivery import open_taken, rows_not_taken, write_taken

REQUIRED_IMAGE_COLUMNS = ("file_path", "faces_number", "upload_ts", "faces_info")
# Kept beside each message's payload, to tell which face of which object version it is.
MESSAGE_ATTRIBUTES = ("file_path", "generation", "upload_ts", "face_index")


def notice_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, "upload_notices", UPLOAD_NOTICE, max_files_per_trigger)


def write_ingest_batch(notices: DataFrame, results: DataFrame, out_dir: str, batch_id: int) -> None:
    """Ingest one batch of notices: image rows, face messages and quarantine, idempotently."""
    annotated = G.annotate_images(G.upload_records(notices), results).persist()
    try:
        write_annotated_batch(annotated, out_dir, batch_id)
    finally:
        annotated.unpersist()


def write_annotated_batch(
    annotated: DataFrame, out_dir: str, batch_id: int, before_messages: Callable[[], None] | None = None
) -> None:
    """Write all outputs of a batch of annotated object versions, then commit it.

    ``before_messages`` is called between the two main writes; a drill can fail there.
    """
    rows = G.image_rows(annotated, keep=("generation",))
    check_required(rows, REQUIRED_IMAGE_COLUMNS)
    base = out_dir.rstrip("/")
    write_batch(rows, f"{base}/images", batch_id)
    if before_messages:
        before_messages()
    # Messages are encoded from the rows just written, so both outputs agree.
    stored = rows.sparkSession.read.parquet(f"{base}/images/batch_id={int(batch_id)}")
    faces = faces_from_image_rows(stored, keep=("generation",))
    write_batch(encode_faces(faces, keep=MESSAGE_ATTRIBUTES), f"{base}/messages", batch_id)
    write_batch(G.detector_failures(annotated), f"{base}/quarantine", batch_id)
    commit(rows.sparkSession, base, batch_id, [])


def start_ingest(notices: DataFrame, results: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming ingest of ``notices`` against the detector table ``results``."""
    taken = f"{out_dir.rstrip('/')}/notices"
    open_taken(notices.sparkSession, taken, UPLOAD_NOTICE)
    open_commits(notices.sparkSession, out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = rows_not_taken(batch, taken, batch_id, "notice_id", "event_time")
        stored = write_taken(rows, taken, batch_id, "notice_id", "event_time")
        new = batch.sparkSession.read.schema(UPLOAD_NOTICE).parquet(stored)
        write_ingest_batch(new, results, out_dir, batch_id)

    return (
        notices.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(run)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_ingested(spark: SparkSession, out_dir: str, part: str = "images") -> DataFrame:
    """One output of the ingest (``images``, ``messages`` or ``quarantine``), each version as first noticed.

    Only committed batches are read.
    """
    rows = committed(spark.read.parquet(f"{out_dir.rstrip('/')}/{part}"), out_dir)
    if "generation" in rows.columns:
        notices = Window.partitionBy("file_path", "generation").orderBy("upload_ts", "batch_id")
        rows = rows.withColumn("_notice", F.rank().over(notices)).where("_notice = 1").drop("_notice")
    hidden = {"images": ["generation"], "messages": MESSAGE_ATTRIBUTES}.get(part, [])
    return rows.drop("batch_id", *hidden)


def count_ingested(spark: SparkSession, out_dir: str, part: str) -> int:
    """The rows of one output that readers see now."""
    if last_commit(spark, out_dir) < 0:
        return 0
    return committed(spark.read.parquet(f"{out_dir.rstrip('/')}/{part}"), out_dir).count()
