"""Jobs that write their results: text reports, the quarantine, the face topic and the ingest.

Each write replaces its target (or its ``batch_id`` folder), so rerunning a job over the
same input leaves the same files: nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from facetally.plans import analytics, image_table, topic
from facetally.sinks.writers import write_json_lines, write_text_lines
from facetally.sources.tables import read_table
from facetally.streaming.ingest import write_ingest_batch


def write_word_count_lines(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Write 'word: count' lines for ``text_lines`` as text files in ``out_dir``."""
    return write_text_lines(analytics.word_count_lines(spark, folder), out_dir)


def write_window_total_lines(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Write the per-window total lines as text files in ``out_dir``."""
    return write_text_lines(topic.window_total_lines(spark, folder), out_dir)


def write_face_message_rejects(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Write the quarantined face messages as a Parquet table."""
    topic.face_message_rejects(spark, folder).write.mode("overwrite").parquet(out_dir)
    return out_dir


def publish_face_messages(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Publish one JSON face message per stored face, as JSON-lines files (the offline topic)."""
    return write_json_lines(image_table.encode_face_messages(spark, folder), out_dir)


def run_ingest(spark: SparkSession, folder: str, out_dir: str, batch_id: int = 0) -> str:
    """Ingest the notices of ``folder`` as batch ``batch_id``: image rows (after a required-column
    check), face messages and quarantine under ``out_dir``. Rerunning the batch replaces it."""
    write_ingest_batch(
        read_table(spark, folder, "upload_notices"), read_table(spark, folder, "detector_results"), out_dir, batch_id
    )
    return out_dir


def ingest_image_files(spark: SparkSession, path: str, detector_factory, out_dir: str, batch_id: int = 0,
                       read_content: bool = True) -> str:
    """Run the detector over the image files under ``path`` and write image rows, face
    messages and failures under ``out_dir`` as batch ``batch_id``."""
    from facetally.operators.detect import image_files
    from facetally.streaming.images import write_image_batch

    write_image_batch(image_files(spark, path, read_content=read_content), detector_factory, out_dir, batch_id,
                      read_content)
    return out_dir


def count_words_in_files(spark: SparkSession, path: str, out_dir: str | None = None):
    """Word counts over text files (one row per line); with ``out_dir``, also write 'word: count' lines."""
    from facetally.operators import text

    counts = text.count_words(spark.read.text(path), "value")
    if out_dir:
        write_text_lines(text.word_count_lines(counts), out_dir)
    return counts


def load_likelihood_names(spark: SparkSession, out_dir: str) -> str:
    """Write the likelihood lookup (0 UNKNOWN to 5 VERY_LIKELY) as a Parquet table.

    The table is replaced, not appended to, so loading it again never duplicates its rows.
    """
    from facetally.operators.lookups import likelihood_names_rows

    likelihood_names_rows(spark).coalesce(1).write.mode("overwrite").parquet(out_dir)
    return out_dir
