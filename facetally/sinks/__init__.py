"""Writers: idempotent per-batch table folders, checked appends, text and JSON-lines output."""

from facetally.sinks.writers import (
    MissingRequiredValues,
    check_required,
    latest_per_key,
    read_batches,
    write_batch,
    write_json_lines,
    write_text_lines,
)

__all__ = [
    "MissingRequiredValues",
    "check_required",
    "latest_per_key",
    "read_batches",
    "write_batch",
    "write_json_lines",
    "write_text_lines",
]
