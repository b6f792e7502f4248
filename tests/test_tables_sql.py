"""Image-table, window-table, ingest and analytics jobs against the DuckDB SQL stating their results."""

import pytest

from facetally.plans import analytics, image_table, ingest, stored, window_table
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (image_table.faces_from_image_rows, image_table.FACES_FROM_IMAGE_ROWS_SQL, False),
    (image_table.image_row_checks, image_table.IMAGE_ROW_CHECKS_SQL, False),
    (image_table.named_image_faces, image_table.NAMED_IMAGE_FACES_SQL, False),
    (image_table.image_report, image_table.IMAGE_REPORT_SQL, lambda r: (r[3], r[1])),
    (image_table.column_profile, image_table.COLUMN_PROFILE_SQL, False),
    (image_table.pair_profile, image_table.PAIR_PROFILE_SQL, False),
    (image_table.faces_per_image_profile, image_table.FACES_PER_IMAGE_PROFILE_SQL, False),
    (image_table.sorted_confidences, image_table.SORTED_CONFIDENCES_SQL, lambda r: r),
    (image_table.image_message_reconciliation, image_table.IMAGE_MESSAGE_RECONCILIATION_SQL, False),
    (window_table.window_report, window_table.WINDOW_REPORT_SQL, lambda r: (r[0], r[2])),
    (window_table.window_detail_report, window_table.WINDOW_DETAIL_REPORT_SQL, lambda r: (r[0], r[2])),
    (window_table.window_bounds_text, window_table.WINDOW_BOUNDS_TEXT_SQL, False),
    (window_table.pane_totals, window_table.PANE_TOTALS_SQL, False),
    (window_table.pane_consistency, window_table.PANE_CONSISTENCY_SQL, False),
    (analytics.count_words, analytics.COUNT_WORDS_SQL, False),
    (analytics.word_count_lines, analytics.WORD_COUNT_LINES_SQL, False),
    (analytics.document_word_count, analytics.DOCUMENT_WORD_COUNT_SQL, False),
    (analytics.list_likelihood_names, analytics.LIST_LIKELIHOOD_NAMES_SQL, False),
    (analytics.likelihood_name_list, analytics.LIKELIHOOD_NAME_LIST_SQL, False),
    (analytics.cogroup_contacts, analytics.COGROUP_CONTACTS_SQL, False),
    (analytics.customer_supplier_cogroup, analytics.CUSTOMER_SUPPLIER_COGROUP_SQL, False),
    (analytics.lineitem_column_profile, analytics.LINEITEM_COLUMN_PROFILE_SQL, False),
    (analytics.lineitem_pair_profile, analytics.LINEITEM_PAIR_PROFILE_SQL, False),
    (ingest.upload_records, ingest.UPLOAD_RECORDS_SQL, False),
    (ingest.annotate_images, ingest.ANNOTATE_IMAGES_SQL, False),
    (ingest.detector_failures, ingest.DETECTOR_FAILURES_SQL, False),
    (ingest.normalized_faces, ingest.NORMALIZED_FACES_SQL, False),
    (ingest.ingest_uploaded_images, ingest.INGEST_UPLOADED_IMAGES_SQL, False),
    (image_table.hourly_bucket_emotions, image_table.HOURLY_BUCKET_EMOTIONS_SQL, False),
    (stored.ingest_batch_outputs, stored.INGEST_BATCH_OUTPUTS_SQL, False),
    (stored.latest_image_faces, stored.LATEST_IMAGE_FACES_SQL, False),
    (stored.republish_missing_faces, stored.REPUBLISH_MISSING_FACES_SQL, False),
    (stored.uploads_to_emotion_windows, stored.UPLOADS_TO_EMOTION_WINDOWS_SQL, False),
    (stored.ingest_through_failures, stored.INGEST_THROUGH_FAILURES_SQL, False),
    (stored.newest_hour_image_report, stored.NEWEST_HOUR_IMAGE_REPORT_SQL, lambda r: (r[3], r[1])),
    (stored.running_face_profile, stored.RUNNING_FACE_PROFILE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql), ordered)
