"""Text cleaning and message-field expressions.

Default cleaning turns every maximal run of characters other than ASCII letters
and digits into one space, removes edge spaces and lower-cases. The result
holds only ``a-z``, ``0-9`` and single inner spaces, so cleaning is idempotent
and case, punctuation and spacing of the input only matter through it.

The legacy cleaning keeps the older order of steps (replace single symbols,
trim spaces, lower-case, then collapse white space), which can leave one edge
space when the text starts or ends with a tab or line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive default cleaning.
NON_ALNUM_RUN = "[^a-zA-Z0-9]+"
# Legacy cleaning: one symbol at a time, white space kept.
LEGACY_SYMBOL = r"[^a-zA-Z0-9\s]"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE_RUN = r"\s+"
EDGE_WHITE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Default cleaning; null stays null, a text without letters or digits gives ''."""
    return F.lower(F.trim(F.regexp_replace(_col(c), NON_ALNUM_RUN, " ")))


def clean_text_sql(column: str) -> str:
    """The default cleaning as a SQL expression, for SQLTransformer stages."""
    return f"lower(trim(regexp_replace({column}, '{NON_ALNUM_RUN}', ' ')))"


def legacy_clean_text(c) -> Column:
    """Older cleaning order: symbols to spaces, trim U+0020, lower-case, collapse white space."""
    step = F.lower(F.trim(F.regexp_replace(_col(c), LEGACY_SYMBOL, " ")))
    return F.regexp_replace(step, WHITE_SPACE_RUN, " ")


def strip_edges(c) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(_col(c), EDGE_WHITE_SPACE, "")


def message_text(subject, body) -> Column:
    """Subject and body joined by one space; a null subject is left out."""
    return F.concat_ws(" ", _col(subject), _col(body))


def mailbox_of(file_col) -> Column:
    """Mailbox of a stored message path ``mailbox/folder/number.``: the part before the first '/'."""
    return F.substring_index(_col(file_col), "/", 1)


def sender_domain(sender) -> Column:
    """Lower-cased text after the last '@' of a sender; null without an '@'."""
    s = _col(sender)
    return F.when(F.instr(s, "@") > 0, F.lower(strip_edges(F.substring_index(s, "@", -1))))
