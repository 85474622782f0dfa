"""Column expressions shared by the operators. All are built-in Spark SQL functions."""

from textsieve.functions.labels import (
    binarize_label,
    contribution_label,
    map_label_value,
    normalize_verdict,
    verdict_label,
)
from textsieve.functions.text import (
    clean_text,
    clean_text_sql,
    legacy_clean_text,
    mailbox_of,
    message_text,
    sender_domain,
    strip_edges,
)

__all__ = [
    "binarize_label",
    "clean_text",
    "clean_text_sql",
    "contribution_label",
    "legacy_clean_text",
    "mailbox_of",
    "map_label_value",
    "message_text",
    "normalize_verdict",
    "sender_domain",
    "strip_edges",
    "verdict_label",
]
