"""Rule vocabularies: type rules, category rules and severity ranks.

The three rule tables are fixed-size vocabularies that never grow with the
data (six type rules, five category labels, seven severities by default).
They are read once and compiled into literal expressions, so every rule test
is a plain column expression inside whole-stage code generation rather than a
join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shipnotes.sources.tables import Tables


@dataclass(frozen=True)
class TypeRule:
    position: int
    label: str
    checkbox_text: str


@dataclass(frozen=True)
class CategoryRule:
    label: str
    section: str
    kind: str
    rank: int | None


@dataclass(frozen=True)
class Rules:
    """The vocabularies one job applies."""

    types: tuple[TypeRule, ...]
    categories: tuple[CategoryRule, ...]
    severities: tuple[tuple[str, int], ...]

    @property
    def type_labels(self) -> list[str]:
        return [r.label for r in self.types]

    def category_kinds(self, sections: tuple[str, ...] | None = None) -> list[tuple[str, str, int | None, list[str]]]:
        """``(section, kind, rank, labels)`` per distinct category, in first-seen order."""
        kinds: dict[tuple[str, str], tuple[int | None, list[str]]] = {}
        for r in self.categories:
            if sections is not None and r.section not in sections:
                continue
            rank, labels = kinds.get((r.section, r.kind), (r.rank, []))
            if rank is None:
                rank = r.rank
            labels.append(r.label)
            kinds[(r.section, r.kind)] = (rank, labels)
        return [(s, k, rank, labels) for (s, k), (rank, labels) in kinds.items()]

    def category_labels(self, sections: tuple[str, ...] | None = None) -> list[str]:
        return sorted({r.label for r in self.categories if sections is None or r.section in sections})

    @property
    def severity_rank(self) -> dict[str, int]:
        return dict(self.severities)


def rules_from_frames(types: DataFrame, categories: DataFrame, severities: DataFrame) -> Rules:
    """Read the three rule tables into a :class:`Rules`."""
    t = sorted(
        (TypeRule(r["position"], r["label"], r["checkbox_text"]) for r in types.collect()),
        key=lambda r: r.position,
    )
    c = [
        CategoryRule(r["label"], r["section"], r["kind"], r["rank"])
        for r in sorted(categories.collect(), key=lambda r: r["label"])
    ]
    s = tuple(
        sorted(((r["severity"], r["rank"]) for r in severities.collect()), key=lambda x: x[1])
    )
    return Rules(tuple(t), tuple(c), s)


def load_rules(spark: SparkSession, root: str) -> Rules:
    """The rule vocabularies stored under ``root``."""
    tb = Tables(spark, root)
    return rules_from_frames(tb.type_rules, tb.category_rules, tb.severity_ranks)
