"""What the pipeline keeps, on documents made up for the test."""

import random

import pytest

import corpus_pipeline


def _prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(500)}" for _ in range(words))


def _folder(spark, path, labels):
    """Documents with an exact copy, a near copy, a secret, odd rows and columns with common names."""
    near = _prose(1).split()
    near[3] = "changed"
    texts = {i: _prose(i) for i in range(20)} | {20: _prose(1), 21: " ".join(near), 22: None, 23: "", 24: f'{_prose(24)} token = "abcdef0123"'}
    texts |= {i: f"{_prose(i)} vile hateful slur" for i in range(40, 50)}
    rows = [(i, t, "x", i, 1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, found string, id long, token int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _kept(spark, folder):
    """Ids after each stage but the last, and the last stage's documents."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, step in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = step(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    return kept, docs


def test_every_stage_does_its_part(spark, tmp_path):
    labels = [(i, 1, int(i >= 40)) for i in [*range(20), *range(40, 50)]]
    folder = _folder(spark, str(tmp_path), labels)
    kept, docs = _kept(spark, folder)
    clean = set(range(25))
    assert kept[0] == clean
    assert kept[1] == clean - {1, 22}
    assert kept[2] == kept[3] == clean - {1, 22, 21}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[24] == f"{_prose(24)} [assign]\"" and texts[5] == _prose(5)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[3]


@pytest.mark.parametrize("labels", [[], [(i, 1, 0) for i in range(20)]])
def test_one_sided_labels_reject_nothing(spark, tmp_path, labels):
    folder = _folder(spark, str(tmp_path), labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == docs.count()
