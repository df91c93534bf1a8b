"""Test the cuckoo filter, the text index built on it, and exact deduplication against its SQL."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scoremill.llm.cuckoo import CuckooFilter
from scoremill.llm.exact_duplicates import TextIndex, exact_duplicates
from scoremill.llm.queries import EXACT_COPY_GROUPS_SQL, exact_copy_groups
from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_matches_sql, documents


def test_cuckoo_filter_resizes_and_deletes_with_few_false_positives():
    digests = [sha256(b"%d" % number).digest() for number in range(30_000)]
    cuckoo, inserted = CuckooFilter(), []
    for digest in digests[:10_000]:
        inserted.append(digest)
        if not cuckoo.add(digest):
            cuckoo = cuckoo.regrown(inserted)
    assert len(bytes(cuckoo)) < 4 * len(inserted)
    for digest in inserted[5000:]:
        cuckoo.remove(digest)

    restored = CuckooFilter(bytes(cuckoo))
    assert all(digest in restored for digest in digests[:5000])
    assert sum(digest in restored for digest in digests[5000:]) < 10


def test_sample_corpus_duplicates_match_sql(spark, sample_book):
    assert_matches_sql(
        exact_copy_groups(spark, sample_book), EXACT_COPY_GROUPS_SQL, sample_book
    )


def test_only_byte_identical_texts_are_duplicates(spark):
    long_text = "é" * 500_000
    groups = {
        "": [1, 2],
        "a": [3, 4, 4, None],
        "A": [5],
        "a ": [None],
        long_text: [6, 7],
        long_text + "x": [8],
        "hot": list(range(100, 1100)),
    }
    rows = [(i, None if i == 1 else text) for text, ids in groups.items() for i in ids]
    keep_ids = {
        text: max(filter(None, ids), default=None) for text, ids in groups.items()
    }
    expected = [
        (
            i,
            keep_ids[text],
            len(ids),
            i == keep_ids[text],
            sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for i in ids
    ]
    assert_rows_equal(exact_duplicates(documents(spark, rows)), expected)
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path):
    def make_docs(ids: range, id_offset: int = 0):
        return documents(
            spark, [(number + id_offset, f"text {number}") for number in ids]
        )

    TextIndex.empty(spark, buckets=2).insert(make_docs(range(100))).save(
        str(tmp_path / "first")
    )
    index = TextIndex.load(spark, str(tmp_path / "first"))
    index = index.delete(make_docs(range(-5, 20))).insert(
        make_docs(range(10, 900), id_offset=1000)
    )
    index = index.save(str(tmp_path / "second"))

    expected = [
        (number + 1000, 2 if 20 <= number < 100 else 1) for number in range(10, 900)
    ]
    assert_rows_equal(index.entries.select("keep_id", "group_size"), expected)
    assert_rows_equal(
        index.lookup(make_docs(range(2000))), [(n, n + 1000) for n in range(10, 900)]
    )


def test_hash_collision_is_not_treated_as_duplicate(spark, monkeypatch):
    constant_digest = F.lit(bytes(32)).alias("digest")
    monkeypatch.setattr(
        "scoremill.llm.exact_duplicates._digest", lambda: constant_digest
    )
    index = TextIndex.empty(spark, buckets=1).insert(documents(spark, [(1, "one")]))
    assert_rows_equal(
        index.lookup(documents(spark, [(2, "one"), (3, "other")])), [(2, 1)]
    )
    with pytest.raises(Exception, match="share a digest"):
        index.insert(documents(spark, [(3, "other")])).entries.collect()
