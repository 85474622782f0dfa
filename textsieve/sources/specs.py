"""The configured message sources and their column maps.

Each source is a table whose columns are all strings. Its column map renames
source columns to the corpus columns ``text`` and ``label``; a column that
already carries a target name but is not itself a map key is dropped first.
``label_values`` is the explicit value map used when labels are mapped by value
instead of by the substring rule; ``known_labels`` are the two values a data
quality check expects.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class SourceSpec:
    name: str
    column_map: tuple[tuple[str, str], ...]
    label_values: tuple[tuple[str, int], ...] = ()
    known_labels: tuple[str, ...] = ()
    constant_label: str | None = None
    sample_limit: int | None = None
    sample_size: int | None = None
    csv_options: tuple[tuple[str, str], ...] = field(default=())

    @property
    def map(self) -> dict[str, str]:
        return dict(self.column_map)

    @property
    def value_map(self) -> dict[str, int]:
        return dict(self.label_values)

    def with_constant_label(self, value: str) -> "SourceSpec":
        return replace(self, constant_label=value)


# Source tables, their column maps (source column -> corpus column), label
# value maps and expected label values. The mail archive has no label column;
# its row limit 0 means "no limit" and 50000 is its configured sample size.
DEFAULT_SOURCES: tuple[SourceSpec, ...] = (
    SourceSpec("mail_archive", (("message", "text"),), sample_limit=0, sample_size=50000),
    SourceSpec(
        "opinion_reviews",
        (("deceptive", "label"), ("text", "text")),
        label_values=(("deceptive", 1), ("truthful", 0)),
        known_labels=("truthful", "deceptive"),
    ),
    SourceSpec(
        "sms_messages",
        (("v2", "text"), ("v1", "label")),
        label_values=(("spam", 1), ("ham", 0)),
        known_labels=("ham", "spam"),
    ),
    SourceSpec(
        "labelled_mails",
        (("text", "text"), ("label_num", "label")),
        label_values=(("1", 1), ("0", 0)),
        known_labels=("0", "1"),
    ),
    SourceSpec(
        "filter_bodies",
        (("body", "text"), ("label", "label")),
        label_values=(("1", 1), ("0", 0)),
        known_labels=("0", "1"),
    ),
)


def source_by_name(name: str, sources=DEFAULT_SOURCES) -> SourceSpec:
    for spec in sources:
        if spec.name == name:
            return spec
    raise KeyError(name)


def labelled_sources(sources=DEFAULT_SOURCES) -> tuple[SourceSpec, ...]:
    """Sources whose column map provides a label (or that carry a constant label)."""
    return tuple(s for s in sources if "label" in s.map.values() or s.constant_label is not None)
