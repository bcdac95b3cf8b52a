"""Training by epochs on made-up rows, and the saved state on the small tables."""

import numpy as np
from pyspark.sql import functions as F

from catfold.functions.scores import top_index
from catfold.operators import epochs, models as ml
from catfold.plans import models


def test_first_step_follows_the_gradient(spark):
    trainer = epochs.EpochTrainer(spark.createDataFrame([("a", "word", 1)], "key string, text string, label int"),
                                  "text", "label", "key", 3, rate=0.5)
    trainer.run_epoch()
    met = trainer.state[np.abs(trainer.state).sum(axis=1) > 0]
    assert np.allclose(met, 0.5 * np.array([[-1, 2, -1]] * 2) / 3, atol=1e-8)


def test_many_tasks_learn_the_same_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(epochs, "TASK_ROWS", 50)
    rows = spark.range(400).selectExpr("cast(id as string) key", "int(id % 4) label", "concat('topic', id % 4, ' noise', id % 7) text")
    rows = rows.unionByName(spark.createDataFrame([("none", 0, None)], "key string, label int, text string"))
    states = []
    for data in (rows, rows.repartition(5).orderBy(F.desc("key"))):
        trainer = epochs.EpochTrainer(data, "text", "label", "key", 5)
        for _ in range(2):
            model = trainer.run_epoch()
        states.append(trainer.state)
    assert np.array_equal(*states)
    scored = ml.logits(model, rows.where("text is not null"))
    assert scored.where(top_index("logits") == F.col("label")).count() == 400


def test_best_state_is_saved(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    found = models.best_epoch_training(spark, root, scratch).collect()
    assert [r["epoch"] for r in found] == [1, 2, 3]
    best, = [r for r in found if r["chosen"]]
    assert best["accuracy"] == max(r["accuracy"] for r in found) and best == next(r for r in found if r["accuracy"] == best["accuracy"])[:3] + (True,)
    rows = models.three_field_rows(spark, root)
    test = ml.ClassifierBundle.load(spark, scratch).predict(rows.where("split = 'test'"))
    assert test.where("top_label_idx = label_id").count() / test.count() == best["accuracy"]
    most = rows.where("split = 'train'").groupBy("label_id").count().orderBy(F.desc("count"), "label_id").first()["label_id"]
    assert best["accuracy"] > test.where(F.col("label_id") == most).count() / test.count()
