"""Shared lines against a plain version."""

from collections import defaultdict
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from catfold.llm import line_dedup, spans
from catfold.llm.joins import join_by_weight

WHITE = " \t\n\v\f\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars, min_documents):
    """(doc_id, text) rows -> (doc_id, lines, dropped, text left), by dictionaries."""
    form = lambda line: line.strip(WHITE).translate(UPPER)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(form(line)) >= min_chars:
                holders[form(line)].add(doc_id)
    rank = lambda i: (i is not None, i or 0)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[form(line)]) < min_documents
                or rank(doc_id) == max(map(rank, holders[form(line)]))]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def found(docs, **options):
    rows = line_dedup.drop_shared_lines(docs, **options).collect()
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in rows), key=repr)


def test_equals_plain_version(spark):
    # Made-up documents: shared lines in odd spelling, repeated and missing ids, blank lines.
    notice, menu = "All rights reserved by É. Nobody and partners", "home | news | about | contact | imprint |"
    rows = [(i, f"Text {i}\n  {notice.upper() if i % 2 else notice} \t\nend") for i in range(8)]
    rows += [(i, f"{menu}\r\n\nown line of document number {i}, long enough\n{menu}") for i in range(20, 24)]
    rows += [(23, f"{menu}\nsecond text of the same id"), (None, f"{menu}\n{notice}"), (None, f"{menu}"), (None, None),
             (30, ""), (31, None), (32, "\n\n"), (7, rows[7][1]), (7, rows[7][1]), (0, "x" * 39), (33, f"\v{notice}\f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for options in ({"min_chars": 40, "min_documents": 5}, {"min_chars": 1, "min_documents": 2}):
        assert found(docs, **options) == plain(rows, **options)


def test_odd_rows_and_clashing_columns(spark, odd_docs):
    extra = odd_docs.selectExpr("*", "1 as n_lines", "2 as version", "3 as key", "4 as position", "5 as _row", "6 as _lost")
    got = line_dedup.drop_shared_lines(extra, min_chars=5, min_documents=2)
    assert set(got.columns) == {*extra.columns, "n_dropped"}
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=repr) == plain(rows, 5, 2)
    assert got.where("version = 2 and `key` = 3 and _row = 5").count() == len(rows)
    assert line_dedup.drop_shared_lines(odd_docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aÉ \t\n", max_size=12), min_size=1, max_size=5))
def test_lines_of_blocks(texts):
    (data, offsets), = spans.blocks(pa.array(texts))
    text, position, keys = line_dedup.line_keys(data, offsets, 2)
    want = [(i, j, line.strip(WHITE)) for i, t in enumerate(texts) for j, line in enumerate(t.split("\n"))
            if len(line.strip(WHITE)) >= 2]
    assert list(zip(text, position)) == [w[:2] for w in want]
    assert len(set(keys)) == len({w[2] for w in want})


def test_join_by_weight_takes_either_way(spark):
    rows = spark.createDataFrame([(i % 7 if i % 2 else 7, i) for i in range(200)], "k long, v long")
    keys = rows.groupBy("k").count()
    want = sorted((r.k, r.v) for r in rows.collect())
    for hot in (1, 3, 1000):
        assert sorted((r.k, r.v) for r in join_by_weight(rows, keys, "k", "count", hot).collect()) == want


def test_query_on_small_tables(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, n, d, sha256(t.encode()).hexdigest()) for i, n, d, t in plain(docs, 40, 5)]
    assert sorted(map(tuple, line_dedup.document_lines(spark, small).collect())) == sorted(want)
    assert any(d for _, _, d, _ in want)
