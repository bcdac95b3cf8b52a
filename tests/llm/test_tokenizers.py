"""Token counts, ids and files against the public tokenizer libraries."""

import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catfold.llm import byte_bpe, spans, token_counts, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", " ", "it's  I'LL don't 's 're'x ''s !'s 12345 ½ ² x", "a<|endoftext|> b<|startoftext|>c <|endoftext|",
         "ÀÉ́ é ΑΣ Σ ς İ ß ﬁ", "a　b c\x1cd\x85e　　x", "日本語 テスト 한국어 😀😀 👨‍👩‍👧", "'", "'r 'v' 'll",
         "x" * 3000, "=-" * 500, "\n\t  \r\n 'd", "a'sb'tc 9's", "  's", "\n\n's a \n", "aaaa " * 20 + "\n\n\n"]
#: Pieces that meet in ways the split patterns care about.
SNIPPETS = st.sampled_from(["'", "s", "re", "ll", " ", "  ", "\n", "　", "a", "The", "é", "日", "7", "½", "!", "--",
                            "😀", "ver", "tion", "'t", "'ve", "_", "\t", "ing", "é"])


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(tokenizer_dir, token_counts.VOCABULARY))


@pytest.fixture(scope="module")
def counter(tokenizer_dir):
    return token_counts._counter(os.path.join(tokenizer_dir, token_counts.VOCABULARY))


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return byte_bpe._encoder(os.path.join(tokenizer_dir, byte_bpe.RANKS))


@pytest.fixture(scope="module")
def byte_tokenizer(encoder):
    import tiktoken
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=encoder._token_of, special_tokens={})


def encode_all(encoder, texts):
    out = []
    for data, offsets in spans.blocks(pa.array(texts, pa.string())):
        ids, ends, at = encoder.encode(data, offsets)
        assert bytes(encoder.decode(ids)) == data.tobytes()
        for a, b, text in zip(at, at[1:], texts[len(out):]):
            assert b == a or ends[b - 1] == len(text.encode())
            out.append(ids[a:b].tolist())
    return out


def test_counts_match_library(counter, word_tokenizer):
    want = [len(word_tokenizer.encode(t, add_special_tokens=False)) for t in TEXTS]
    assert counter.counts(pa.array([*TEXTS, None])).tolist() == [*want, 0]


def test_ids_match_library(encoder, byte_tokenizer):
    assert encode_all(encoder, TEXTS) == [byte_tokenizer.encode_ordinary(t) for t in TEXTS]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(SNIPPETS, max_size=25).map("".join), min_size=1, max_size=4))
def test_any_mixture_matches_both_libraries(counter, word_tokenizer, encoder, byte_tokenizer, texts):
    assert encode_all(encoder, texts) == [byte_tokenizer.encode_ordinary(t) for t in texts]
    assert counter.counts(pa.array(texts)).tolist() == [
        len(word_tokenizer.encode(t, add_special_tokens=False)) for t in texts]


def test_transducer_starts_anew_when_full(counter, word_tokenizer, monkeypatch):
    monkeypatch.setattr(counter._transducer, "_max_states", 10)
    for text in TEXTS:
        assert counter.counts(pa.array([text])).tolist() == [len(word_tokenizer.encode(text, add_special_tokens=False))]


def test_full_cache_changes_nothing():
    cache = spans.SpanCache(slots_log2=3, pool_size=40)
    compute = lambda words: lambda at: (np.repeat(words[at], 3).astype(np.int32), np.full(len(at), 3))
    rng = np.random.default_rng(1)
    for _ in range(50):
        words = rng.integers(0, 30, 20)
        values, sizes = cache.lookup(spans.mixed(words.astype(np.uint64) + np.uint64(1)), compute(words))
        assert values.tolist() == np.repeat(words, 3).tolist() and set(sizes) == {3}


def test_count_table(spark, odd_docs, tokenizer_dir, word_tokenizer):
    rows = token_counts.count_tokens(odd_docs, os.path.join(tokenizer_dir, token_counts.VOCABULARY)).collect()
    want = sorted((len((r.text or "").encode()), len(word_tokenizer.encode(r.text or "", add_special_tokens=False)))
                  for r in odd_docs.collect())
    assert sorted((r.n_bytes, r.n_tokens) for r in rows) == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)
    assert token_counts.count_tokens(odd_docs.limit(0), "unused").count() == 0


def test_encode_and_decode_tables(odd_docs, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, byte_bpe.RANKS)
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, ranks), ranks).collect()
    assert len(back) == odd_docs.count()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in back)
    assert all(len(r.tokens.ids) == len(r.tokens.ends) and r.kept == "kept" for r in back)
    assert byte_bpe.encode_documents(odd_docs.limit(0), ranks).count() == 0


def test_verified_tokens(odd_docs, tokenizer_dir, monkeypatch):
    ranks = os.path.join(tokenizer_dir, byte_bpe.RANKS)
    rows = byte_bpe.encode_verified(odd_docs, ranks).collect()
    decode = byte_bpe._encoder(ranks).decode
    texts = [decode(np.array(r.ids, np.int64)).tobytes().decode() for r in rows]
    assert sorted(texts) == sorted(r.text or "" for r in odd_docs.collect())
    assert all(len(r.ids) == len(r.ends) and "text" not in r for r in rows)
    assert byte_bpe.encode_verified(odd_docs.limit(0), ranks).count() == 0


def test_wrong_decoder_ends_the_run(tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, byte_bpe.RANKS)

    class Frame:  # runs the function that Spark would call, with a decoder that loses a byte
        def __init__(self, batch):
            self.batch, self.columns, self.schema = batch, batch.schema.names, T.StructType([T.StructField("text", T.StringType())])

        def drop(self, *_):
            return self

        def mapInArrow(self, function, schema):
            return list(function(iter([self.batch])))

    batch = pa.record_batch([pa.array(["some text", None])], ["text"])
    assert byte_bpe.encode_verified(Frame(batch), ranks)[0]["ends"].to_pylist()[1] == []
    encoder = byte_bpe._encoder(ranks)
    right, encoder.decode = encoder.decode, lambda tokens: type(encoder).decode(encoder, tokens)[1:]
    try:
        with pytest.raises(ValueError, match="do not decode"):
            byte_bpe.encode_verified(Frame(batch), ranks)
    finally:
        encoder.decode = right


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(SNIPPETS, max_size=25).map("".join), min_size=1, max_size=4))
def test_cached_pieces_match_library(tokenizer_dir, word_tokenizer, texts):
    encoder = token_files._encoder(os.path.join(tokenizer_dir, token_files.VOCABULARY))
    texts = [*texts, *TEXTS[:6]]
    for data, offsets in spans.blocks(pa.array(texts)):
        ids, at = encoder.encode(data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [
            word_tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_search_by_id_skips_row_groups(spark, tokenizer_dir, scratch):
    docs = spark.range(0, 20_000, 2, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    token_files.write_token_files(docs, scratch, os.path.join(tokenizer_dir, token_files.VOCABULARY))

    def scanned(doc_id):
        found = spark.read.orc(scratch).where(F.col("doc_id") == doc_id)._jdf
        found.collectAsList()
        return found.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    assert 0 < scanned(8000) <= 2000  # one or two row groups of 1,000
    assert scanned(8001) == 0  # within the range of a row group, but not in its Bloom filter


def test_token_files_round_trip(spark, odd_docs, tokenizer_dir, word_tokenizer, scratch):
    vocabulary = os.path.join(tokenizer_dir, token_files.VOCABULARY)
    token_files.write_token_files(odd_docs, scratch, vocabulary)
    files = token_files.read_token_files(spark, scratch)
    rows = files.select("*", token_files.ids_checksum(files.ids).alias("crc")).orderBy("start").collect()
    want = sorted((r.doc_id is not None, r.doc_id or 0,
                   word_tokenizer.encode(r.text or "", add_special_tokens=False).ids + [token_files.END_TOKEN])
                  for r in odd_docs.collect())
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in rows) == want
    assert [(r.doc_id is not None, r.doc_id or 0) for r in rows] == [w[:2] for w in want]
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens == len(r.ids)
        assert r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += r.n_tokens
    token_files.write_token_files(odd_docs.limit(0), scratch + "/none", vocabulary)


def test_letter_classes_follow_unicode():
    data = np.frombuffer("aé日ſ½7 　!😀".encode(), np.uint8)
    classes = [c for c in spans.byte_classes(data).tolist() if c != spans.INNER]
    kinds = {"L": spans.LETTER, "N": spans.NUMBER, "Z": spans.SPACE}
    assert classes == [kinds.get(unicodedata.category(c)[0], spans.OTHER) for c in "aé日ſ½7 　!😀"]
