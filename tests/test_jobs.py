"""Job-level properties that have no SQL statement: resumption, round trips, models."""

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from catfold.operators import requests
from catfold.operators.requests import ReplyStore, arrow_uri, run_requests
from catfold.operators.upsert import merge_actions, merge_rows
from catfold.plans import corpus, external, models, posts, scores, weekly
from catfold.sources.schemas import CATEGORY_COLUMNS
from catfold.sources.store import VersionedTable
from catfold.sources.tables import read_table, read_taxonomy, snapshot_weeks
from catfold.streaming import jobs as streaming


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_resumes_without_redoing_weeks(spark, small, scratch):
    full = _sorted(weekly.category_backfill(spark, small, table=f"{scratch}/a"))
    weekly.category_backfill(spark, small, table=f"{scratch}/b", stop_after=3)
    weeks = [f"{y}-{w:02d}" for y, w in snapshot_weeks(spark, small)]
    table = VersionedTable(spark, f"{scratch}/b")
    assert table.tags() == [weeks[2]]
    assert _sorted(weekly.category_backfill(spark, small, table=f"{scratch}/b")) == full
    assert table.tags() == [weeks[2], weeks[-1]]
    assert _sorted(weekly.category_backfill(spark, small, table=f"{scratch}/b")) == full
    assert table.current_version() == 2


def test_published_table_has_no_action(spark, small, scratch):
    merged = weekly.category_upsert(spark, small, table=scratch)
    published = VersionedTable(spark, scratch).read()
    assert published.columns == CATEGORY_COLUMNS
    assert _sorted(published) == _sorted(merged.select(*CATEGORY_COLUMNS))


def test_merge_of_made_up_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "k string, v string")
    target, updates = table([("a", "1"), ("b", "2"), ("d", "4")]), table([("b", None), ("c", "3")])
    assert _sorted(merge_rows(target, updates, "k")) == [("a", "1"), ("b", None), ("c", "3"), ("d", "4")]
    first = merge_actions(target, updates, "k")
    assert _sorted(first) == [("b", "updated"), ("c", "inserted")]
    again = merge_actions(merge_rows(target, updates, "k"), table([("c", "5"), ("d", "5")]), "k", first)
    assert _sorted(again) == [("b", "updated"), ("c", "inserted"), ("d", "updated")]


def test_weekly_refresh_rerun_is_idempotent(spark, small, scratch):
    ts = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    first = {r["acnt_id"]: r for r in weekly.weekly_category_refresh(spark, small, run_ts=ts, table=scratch).collect()}
    second = {r["acnt_id"]: r for r in weekly.weekly_category_refresh(spark, small, run_ts=ts, table=scratch).collect()}
    assert first.keys() == second.keys()
    assert all(tuple(first[k])[:-1] == tuple(second[k])[:-1] for k in first)
    assert {r["action"] for r in second.values()} == {"updated"}


def test_streaming_restart_and_replay(spark, small, scratch):
    """Feed snapshot files in two steps, then replay a file under a new name: the result
    equals one batch over all files."""
    src = f"{scratch}/src"
    media = read_table(spark, small, "ig_media")
    weeks = sorted({(r["year"], r["week"]) for r in media.select("year", "week").distinct().collect()})
    half = weeks[: len(weeks) // 2]
    cond = F.struct("year", "week").isin([F.struct(F.lit(y), F.lit(w)) for y, w in half])
    media.where(cond).write.mode("append").parquet(src)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    streaming.run_post_dedupe(spark, src, out, ck)
    media.where(~cond).write.mode("append").parquet(src)
    streaming.run_post_dedupe(spark, src, out, ck)
    media.where(cond).write.mode("append").parquet(src)
    streaming.run_post_dedupe(spark, src, out, ck)
    batch = streaming.streaming_post_dedupe(spark, small, out=f"{scratch}/batch")
    assert _sorted(streaming.read_post_dedupe(spark, out)) == _sorted(batch)


def test_streaming_rollup_restart(spark, small, scratch):
    src = f"{scratch}/src"
    media = read_table(spark, small, "ig_media")
    media.where(F.col("week") % 2 == 0).write.mode("append").parquet(src)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    streaming.run_account_votes(spark, small, src, out, ck)
    media.where(F.col("week") % 2 == 1).write.mode("append").parquet(src)
    streaming.run_account_votes(spark, small, src, out, ck)
    once = streaming.streaming_account_rollup(spark, small, out=f"{scratch}/once")
    assert _sorted(streaming.read_account_rollup(spark, small, out)) == _sorted(once)


def test_replayed_batch_counts_once(spark, small, scratch):
    """A second attempt at a batch, as after a crash, changes nothing; neither does merging."""
    media = read_table(spark, small, "ig_media")
    media.write.parquet(f"{scratch}/src")
    streaming.run_account_votes(spark, small, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck")
    once = _sorted(streaming.read_account_rollup(spark, small, f"{scratch}/out"))
    attempt = spark.read.parquet(f"{scratch}/out/updates/batch_id=0").drop("attempt")
    attempt.write.parquet(f"{scratch}/out/updates/batch_id=0/attempt=again")
    assert _sorted(streaming.read_account_rollup(spark, small, f"{scratch}/out")) == once
    streaming.run_account_votes(spark, small, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck")
    assert _sorted(streaming.read_account_rollup(spark, small, f"{scratch}/out")) == once


def test_csv_export_round_trip(spark, small):
    back = corpus.corpus_csv_export(spark, small).orderBy("row_id").collect()
    src = sorted(corpus.multilabel_training_set(spark, small).collect(), key=lambda r: r["media_id"])
    assert [r["row_id"] for r in back] == list(range(len(src)))
    for b, s in zip(back, src):
        assert b["media_id"] == s["media_id"] and b["label_id"] == s["label_id"]
        assert b["text"] == (s["text"] or None)
        assert json.loads(b["multi_label"]) == list(s["multi_label"])


def test_ingestion_can_be_repeated(spark, small, scratch, monkeypatch):
    """Twice into one folder, after a failure halfway, and into a folder with other contents."""
    sources = {"a": f"{small}/ig_media.parquet", "b": f"{small}/ig_media.parquet"}
    jobs = {"ingest": lambda out: posts.snapshot_ingest(spark, small, out=out), "merge": lambda out: posts.merge_crawl_sources(spark, sources, out)}
    for name, job in jobs.items():
        first = _sorted(job(f"{scratch}/{name}"))
        assert first and _sorted(job(f"{scratch}/{name}")) == first
        whole, calls = posts.write_readable, []
        with monkeypatch.context() as broken:
            broken.setattr(posts, "write_readable", lambda *a: whole(*a) if calls.append(a) or len(calls) < 2 else 1 / 0)
            with pytest.raises(ZeroDivisionError):
                job(f"{scratch}/{name}-again")
        assert _sorted(job(f"{scratch}/{name}-again")) == first
    with pytest.raises(ValueError, match="something else"):
        posts.snapshot_ingest(spark, small, [(2026, 1)], f"{scratch}/ingest")


def test_backfill_stopped_before_its_merge(spark, small, scratch, monkeypatch):
    full = _sorted(weekly.category_backfill(spark, small, table=f"{scratch}/a"))
    with monkeypatch.context() as broken:
        broken.setattr(weekly, "publish_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            weekly.category_backfill(spark, small, table=f"{scratch}/b")
    monkeypatch.setattr(weekly, "weekly_category_rows", lambda *_: 1 / 0)  # the weeks aren't worked out again
    assert _sorted(weekly.category_backfill(spark, small, table=f"{scratch}/b")) == full


def test_schemes_of_the_journal():
    assert [arrow_uri(p) for p in ("s3a://b/x", "s3n://b/x", "gs://b/x", "file:/tmp/x", "file:///tmp/x", "/tmp/x", "hdfs://h:8020/x")] == [
        "s3://b/x", "s3://b/x", "gs://b/x", "file:///tmp/x", "file:///tmp/x", "/tmp/x", "hdfs://h:8020/x"]


def test_no_call_without_a_journal(spark, scratch, monkeypatch):
    """The unwritable journal is made up."""
    monkeypatch.setattr(requests._Journal, "try_out", lambda _: 1 / 0)
    asked = lambda prompt: open(f"{scratch}-asked".removeprefix("file:"), "w").close() or prompt
    with pytest.raises(ZeroDivisionError):
        run_requests(spark, _requests(spark, ["a"]), "key", "prompt", asked, ReplyStore(spark, scratch))
    assert not os.path.exists(f"{scratch}-asked".removeprefix("file:"))


def test_finished_runs_leave_no_journal(spark, scratch):
    store = ReplyStore(spark, scratch)
    assert run_requests(spark, _requests(spark, ["a", "b"]), "key", "prompt", str.upper, store).count() == 2
    assert store._runs("journal") == set() and store.read().count() == 2


def test_journal_has_a_file_per_task(spark, scratch):
    """The made-up service answers with the number of journal files it finds."""
    found = lambda prompt: str(sum(len(files) for _, _, files in os.walk(f"{scratch}/journal".removeprefix("file:"))))
    replies = run_requests(spark, _requests(spark, ["x"] * 300), "key", "prompt", found, ReplyStore(spark, scratch), parallelism=2)
    assert replies.count() == 300 and replies.agg(F.max(F.col("reply").cast("int"))).first()[0] <= 3


def test_local_journal_is_opened_once(scratch):
    """Opened again by its path, the moved journal would not be found. Its replies are made up."""
    folder = scratch.removeprefix("file:")
    journal = requests._Journal(f"{scratch}/a")
    for key in ("k0", "k1"):
        journal.write({"key": key, "reply": "x", "error": None, "requested_at": dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)})
        assert [r["key"] for r in requests._Journal(f"{scratch}/{'a' if key == 'k0' else 'b'}").read()][-1] == key
        if key == "k0":
            os.rename(f"{folder}/a", f"{folder}/b")
    journal.close()
    assert [r["key"] for r in requests._Journal(f"{scratch}/b").read()] == ["k0", "k1"]


@pytest.mark.parametrize("grows", [True, False])
def test_repeated_task_takes_replies_from_the_journal(spark, scratch, monkeypatch, grows):
    """Two made-up attempts that were cut off, in stores whose files can grow or can't."""
    class Store:
        def __init__(self, store):
            self.store = store

        def __getattr__(self, name):
            if name == "open_append_stream" and not grows:
                raise NotImplementedError
            return getattr(self.store, name)

    asked_at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for keys in (["k0", "k1", "k10", "k3"], ["k11", "k2"]):
        journal = requests._Journal(f"{scratch}/journal/run/0")
        journal._fs = Store(journal._fs)
        for key in keys:
            journal.write({"key": key, "reply": "journal", "error": None, "requested_at": asked_at})
        with journal._open() as stream:
            stream.write(b'{"key": "k4", "rep')
    store = ReplyStore(spark, scratch)
    assert store.answered().count() == 6
    monkeypatch.setattr(requests.uuid, "uuid4", lambda: SimpleNamespace(hex="run"))
    monkeypatch.setattr(ReplyStore, "answered", lambda self: self.read().limit(0))
    twice = _requests(spark, ["asked"] * 12)
    replies = run_requests(spark, twice.union(twice), "key", "prompt", str, store, parallelism=1).collect()
    want = {f"k{i}": "journal" if i in (0, 1, 2, 3, 10, 11) else "asked" for i in range(12)}
    assert len(replies) == 24 and {r.key: r.reply for r in replies} == want
    assert len({(r.key, r.requested_at) for r in replies}) == 12  # a key that comes twice is asked once


def test_drift_of_made_up_models(spark, small, scratch, monkeypatch):
    """A model that repeats the stored labels changes none; one that always says the same changes the others."""
    labels = read_taxonomy(spark, small).labels
    stored = scores.post_predictions(spark, small).where("model_nm = 'three_field'").select("media_id", "top_label_idx", "top_label")

    class Bundle:
        def __init__(self):
            self.labels, self.text_col, self.model = labels, "model_input", None

    monkeypatch.setattr(models.ml.ClassifierBundle, "load", lambda *_: Bundle())
    monkeypatch.setattr(models.ml, "logits", lambda _, df: df.withColumn("logits", F.array(*(F.lit(float(i == 3)) for i in range(26)))))
    rows = models.score_drift(spark, small, "").collect()
    assert rows and all(r.changed == (0 if r.label == labels[3] else r.posts) and r.changed_share == r.changed / r.posts for r in rows)
    week = snapshot_weeks(spark, small)[-1]
    pairs = weekly.usable_post_pairs(spark, small).join(stored, "media_id").select("media_id", "top_label").distinct()
    assert {(r.label, r.posts) for r in rows if (r.year, r.week) == week} == {(r.top_label, r["count"]) for r in pairs.groupBy("top_label").count().collect()}


def test_snapshot_ingest_skips_absent_weeks(spark, small, scratch):
    got = posts.snapshot_ingest(spark, small, weeks=[(2026, 1), (2030, 1)], out=scratch)
    rows = {(r["source"], r["year"], r["week"]): r["rows"] for r in got.collect()}
    assert set(rows) <= {("ig_profiles", 2026, 1), ("ig_media", 2026, 1)}
    expected = read_table(spark, small, "ig_media").where("year = 2026 AND week = 1").count()
    assert rows[("ig_media", 2026, 1)] == expected


def test_approximate_counts_within_bounds(spark, small):
    exact = {(r["year"], r["week"]): r for r in posts.distinct_account_counts(spark, small).collect()}
    for r in posts.approx_distinct_accounts(spark, small).collect():
        e = exact[(r["year"], r["week"])]
        assert abs(r["post_accounts"] - e["post_accounts"]) <= 0.05 * e["post_accounts"]
        assert abs(r["posts"] - e["posts"]) <= 0.05 * e["posts"]


def test_approximate_quantiles_rank_error(spark, small):
    from catfold.functions.text import clean_text
    lengths = sorted(r["n"] for r in read_table(spark, small, "ig_media")
                     .select(F.length(clean_text("media_cn")).alias("n")).where("n > 0").collect())
    n = len(lengths)
    got = posts.approx_caption_length_quantiles(spark, small).collect()[0]
    for q, v in ((0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])):
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _requests(spark, prompts):
    return spark.createDataFrame([(f"k{i}", p) for i, p in enumerate(prompts)], "key string, prompt string")


def test_requests_ask_each_key_until_it_is_answered(spark, scratch):
    """Prompts and the failing service are made up for the test."""
    def flaky(prompt):
        if prompt.endswith("7"):
            raise RuntimeError("x" * 2000)
        return " " if prompt.endswith("8") else prompt.upper()

    store = ReplyStore(spark, scratch)
    first = run_requests(spark, _requests(spark, [f"prompt {i}" for i in range(40)]), "key", "prompt", flaky, store)
    assert first.count() == 40
    errors = [r["error"] for r in first.where("error is not null").collect()]
    assert len(errors) == 4 and all(len(e) > 2000 for e in errors)
    # Other prompts for the same keys: only the eight without an answer are asked.
    second = run_requests(spark, _requests(spark, [f"changed {i}" for i in range(40)]), "key", "prompt", str.upper, store)
    assert second.count() == 48 and store.answered().count() == 40
    assert run_requests(spark, _requests(spark, ["x"] * 40), "key", "prompt", str.upper, store).count() == 48


def test_killed_run_keeps_its_replies(spark, scratch):
    """A made-up service that takes its whole process down at one prompt."""
    def deadly(prompt):
        if prompt == "stop":
            os._exit(1)
        return prompt.upper()

    store = ReplyStore(spark, scratch)
    requests = _requests(spark, [f"prompt {i}" for i in range(20)] + ["stop"])
    with pytest.raises(Exception):
        run_requests(spark, requests, "key", "prompt", deadly, store, parallelism=1)
    kept = store.answered().count()
    assert store.read().count() == kept
    after = run_requests(spark, requests, "key", "prompt", str.upper, store, parallelism=1)
    assert after.count() == 21 and store.answered().count() == 21


def test_short_replies_are_made_up_for(spark, small, scratch):
    """Generators made up for the test: one line at a time, too many lines, and none at all."""
    want = {r["label_id"]: r["deficit"] for r in corpus.class_deficits(spark, small).collect()}
    counts = lambda df: {r["label_id"]: r["count"] for r in df.groupBy("label_id").count().collect()}
    sparse = lambda prompt: "- line\n\n-\n"
    assert counts(external.synthetic_topup(spark, small, sparse, f"{scratch}/a")) == want
    assert counts(external.synthetic_topup(spark, small, lambda p: "- x\n" * 700, f"{scratch}/b")) == want
    none = external.synthetic_topup(spark, small, lambda p: " ", f"{scratch}/c")
    short = external.topup_shortfall(corpus.class_deficits(spark, small), none)
    assert none.count() == 0 and {r["label_id"]: r["deficit"] for r in short.collect()} == want


def _majority_share(spark, root):
    """Share of test rows with the train rows' most common label."""
    rows = corpus.split_frame(corpus.training_frame(spark, root)).select("split", "label_id").collect()
    train = [r["label_id"] for r in rows if r["split"] == "train"]
    test = [r["label_id"] for r in rows if r["split"] == "test"]
    most = min(set(train), key=lambda label: (-train.count(label), label))
    return len(test), test.count(most) / len(test)


def test_each_trained_model_beats_the_majority(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    n, share = _majority_share(spark, root)
    results = {r["model"]: r for r in models.train_and_evaluate(spark, root).collect()}
    assert set(results) == {"three_field", "caption_only", "ensemble"}
    assert all(r["n"] == n and r["accuracy"] > share for r in results.values())
    multi = models.train_multilabel_classifier(spark, root).first()
    assert multi["n_test"] > 0 and 0 <= multi["exact_match"] <= 1 and multi["first_choice_hit"] > share


def test_fresh_scores_let_new_posts_vote(spark, small, scratch):
    """With no stored score at all, accounts are still categorised, and twice the same."""
    model = f"{scratch}/model"
    models.fit_and_save(models.three_field_rows(spark, small), "model_input", read_taxonomy(spark, small).labels, model)
    first = models.fresh_score_refresh(spark, small, model=model, table=f"{scratch}/t")
    voting = {r["acnt_id"] for r in weekly.usable_post_pairs(spark, small).where("acnt_nm is not null").collect()}
    assert {r["acnt_id"] for r in first.where("top_3_category is not null").collect()} == voting
    stored = {r["acnt_id"] for r in weekly.account_label_votes(spark, small).collect()}
    assert stored < voting
    again = models.fresh_score_refresh(spark, small, model=model, table=f"{scratch}/t")
    assert _sorted(first.drop("action")) == _sorted(again.drop("action"))


def test_roll_up_shuffles_no_logits(spark, small):
    plan = weekly.account_category_rollup(spark, small)._jdf.queryExecution().executedPlan().toString()
    logits = [line for line in plan.splitlines() if "logits" in line]
    assert logits and all(any(step in line for step in ("FileScan", "Filter", "Project")) for line in logits)


def test_models_beat_majority_and_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    r = models.train_caption_classifier(spark, root).collect()[0]
    assert r["accuracy"] > r["majority_accuracy"]
    rt = models.model_roundtrip(spark, root).collect()[0]
    assert rt["same_top"] == rt["n"] and rt["max_abs_diff"] == 0.0 and rt["labels"] == 26
    sel = models.model_selection(spark, root).collect()
    assert sum(r["chosen"] for r in sel) == 1


def test_batch_scoring_probabilities(spark, small, scratch):
    models.fit_and_save(models.three_field_rows(spark, small), "model_input", read_taxonomy(spark, small).labels, scratch)
    rows = models.batch_scoring(spark, small, scratch).collect()
    assert rows
    for r in rows[:50]:
        assert len(r["probabilities"]) == 26 and abs(sum(r["probabilities"]) - 1) < 1e-9
        assert r["top_label_idx"] == max(range(26), key=lambda i: (r["probabilities"][i], -i))


def test_tokenize_shapes(spark, small):
    for r in models.tokenize_corpus(spark, small).limit(20).collect():
        assert len(r["input_ids"]) == 128 == len(r["attention_mask"])
        assert r["input_ids"][0] == 2 and sum(r["attention_mask"]) == r["n_tokens"]
        assert r["input_ids"][r["n_tokens"] - 1] == 3


def test_week_read_prunes_partitions(spark, small):
    plan = weekly.week_partition_read(spark, small, "2026-01-07")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "year" in plan and "week" in plan
    assert weekly.week_partition_read(spark, small, "2030-01-01").count() == 0


def test_partitioned_lake_prunes_weeks(spark, small, scratch):
    """On a year=/week= folder layout, week reads prune partitions and the weeks come from
    the folder listing."""
    from catfold.sources.tables import latest_week_monday, read_week, snapshot_weeks
    posts.snapshot_ingest(spark, small, out=scratch).collect()
    lake = f"{scratch}"
    weeks = snapshot_weeks(spark, lake)
    assert weeks == snapshot_weeks(spark, small)
    assert latest_week_monday(spark, lake) == latest_week_monday(spark, small)
    y, w = weeks[0]
    df = read_week(spark, lake, "ig_media", dt.date.fromisocalendar(y, w, 3))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and f"(week#" in plan
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        map(tuple, read_week(spark, small, "ig_media", dt.date.fromisocalendar(y, w, 3)).collect()), key=repr)


def test_prediction_invariants(spark, small):
    from catfold.plans import scores
    for r in scores.post_predictions(spark, small).collect():
        p = r["probabilities"]
        assert len(p) == 26 and abs(sum(p) - 1) < 1e-12
        assert r["top_prob"] == max(p) and p.index(max(p)) == r["top_label_idx"]
    for r in scores.ensemble_predictions(spark, small).collect():
        a = r["avg_logits"]
        assert a.index(max(a)) == r["top_label_idx"] and 0 < r["top_prob"] <= 1
