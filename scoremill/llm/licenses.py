"""Finding license statements with ordered signature rules, in built-in functions only.

A text is reduced to its words, with A to Z lower-cased. A rule's regular expression runs only on
texts that hold its keyword. Where detections overlap, the more telling one is reported.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremill.operators.frames import add_pushdown_barrier, create_lookup_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The priority and the confidence of each kind of rule.
RULE_KINDS = {
    "denial": (5, 0.0),
    "wording": (4, 0.99),
    "base": (3, 0.95),
    "name": (3, 0.9),
    "family": (2, 0.6),
    "hint": (1, 0.3),
}

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


class LicenseRule(NamedTuple):
    """A pattern over words joined by single spaces, every match of which holds the keyword."""

    label: str
    kind: str
    keyword: str
    pattern: str


def load_default_rules() -> list[LicenseRule]:
    """The signatures in ``license_rules.txt``, in their order."""
    lines = (
        (files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [
        LicenseRule(*line.split(maxsplit=3))
        for line in lines
        if line and not line.startswith("#")
    ]


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Every document's ``doc_id``, ``n_words`` and ``detections``, in the order of the text.

    A detection has its ``first_word`` (from 0), ``end_word`` (exclusive), ``label``, ``kind``,
    ``confidence`` and whether it is ``suppressed``. That is the case if it overlaps one of higher
    priority or lies within one of its own priority; of two over the same words the earlier rule
    stands. A null or empty text has no words and no detections. Rows that repeat both id and text
    are reported once, a null id is an id like any other, and other columns are ignored.
    """
    rules = load_default_rules() if rules is None else rules
    matches = _matches(docs, rules).repartition(*_DOCUMENT_COLUMNS).distinct()
    so_far = Window.partitionBy(*_DOCUMENT_COLUMNS, "rule").orderBy("ordinal")
    placed = matches.withColumn(
        "end_word", F.sum(F.col("gap") + F.col("span")).over(so_far)
    )
    placed = placed.withColumn("first_word", F.col("end_word") - F.col("span"))
    detection = F.struct(
        "first_word", "end_word", "label", "kind", "confidence", "suppressed"
    )
    detections = F.collect_list(F.when(F.col("rule").isNotNull(), detection))
    return (
        placed.withColumn("suppressed", _suppression_flags())
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(detections).alias("detections"))
        .drop("text_hash")
    )


def _matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """A row per match, with its words (``span``) and those since the rule's last match (``gap``).

    Documents without a match keep a row of nulls. No text leaves the task that read it.
    """
    layout = StructType.fromDDL(
        "rule int, label string, kind string, keyword string, pattern string, "
        "priority int, confidence double"
    )
    table = [
        (
            order,
            rule.label,
            rule.kind,
            rule.keyword,
            f" (?:{rule.pattern})(?= )",
            *RULE_KINDS[rule.kind],
        )
        for order, rule in enumerate(rules)
    ]
    all_keywords = F.split(
        F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " "
    )
    text = F.coalesce("text", F.lit(""))
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(folded, F.lit(WORD_PATTERN), 0)
    split = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), words.alias("words")
    )
    gated = add_pushdown_barrier(
        split.withColumn("keywords", F.array_intersect("words", all_keywords))
    )
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    candidates = gated.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.size("keywords") > 0, line).alias("line"),
        "keywords",
    ).withColumn("found", F.explode_outer("keywords"))

    def word_counts(pieces: Column) -> Column:
        return F.transform(
            pieces, lambda p: F.length(p) - F.length(F.replace(p, F.lit(" ")))
        )

    applies = (F.col("found") == F.col("keyword")) & F.regexp_like("line", "pattern")
    return (
        candidates.join(
            create_lookup_df(docs.sparkSession, table, layout), applies, "left"
        )
        .withColumn("gaps", word_counts(F.split("line", F.col("pattern"))))
        .withColumn(
            "spans", word_counts(F.regexp_extract_all("line", F.col("pattern"), 0))
        )
        .select("*", F.posexplode_outer("spans").alias("ordinal", "span"))
        .withColumn("gap", F.get("gaps", "ordinal"))
        .drop("line", "keywords", "found", "keyword", "pattern", "gaps", "spans")
    )


def _suppression_flags() -> Column:
    """Two sweeps over a document's detections that track the reach of each priority."""
    first = F.col("first_word")
    end = F.col("end_word")
    priority = F.col("priority")
    others = Window.partitionBy(*_DOCUMENT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = others.orderBy(first, end.desc(), "rule")
    after = others.orderBy(first.desc(), end, F.desc("rule"))
    verdict = F.lit(False)
    for level in sorted({level for level, _ in RULE_KINDS.values()}):
        contained = F.max(F.when(priority == level, end)).over(before) >= end
        from_left = F.max(F.when(priority > level, end)).over(before) > first
        from_right = F.min(F.when(priority > level, first)).over(after) < end
        verdict |= (priority == level) & (contained | from_left | from_right)
    return F.coalesce(verdict, F.lit(False))
