"""The corpus pipeline's stages, each on rows made up for the test, odd ones included."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ODD = [(None, "a row without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "é 日本 " * 10)]


def words(rng, n=60):
    return " ".join(f"w{rng.randint(0, 3000)}" for _ in range(n))


@pytest.fixture
def folder(spark):
    """A folder with labelled documents: the made-up insult makes a text toxic."""
    rng = random.Random(1)
    rows = [(i, f"{words(rng)} {'blockhead ' * (i % 10 == 0)}{words(rng)}", "en", f"s{i % 3}", 1) for i in range(300)]
    path = tempfile.mkdtemp(prefix="pipeline-")
    table = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, table).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=repr)


def test_toxic_documents_go(spark, documents, folder):
    rng = random.Random(2)
    labelled = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = [(1010, f"you blockhead {words(rng)}"), (1011, words(rng)), *((i and 1000 + i, t) for i, t in ODD)]
    kept = corpus_pipeline.drop_toxic_documents(spark, documents(labelled + rows), folder)
    assert set(ids(kept)) == {i for i, _ in labelled + rows if i is None or i % 10} and kept.columns == documents(rows).columns


def test_one_of_each_group_of_near_copies_stays(spark, documents, folder):
    rng = random.Random(3)
    text = words(rng, 600)
    rows = [(12, text), (11, text.replace("w1 ", "w2 ")), (13, text), (20, words(rng, 600)), (4, "one"), (9, "two words")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows), folder)
    assert set(ids(kept)) == {4, 9, 11, 20} and kept.columns == documents(rows).columns


def test_shared_passages_are_cut(spark, documents, folder):
    rng = random.Random(4)
    passage, own = words(rng, 50), [words(rng, 20) for _ in range(3)]
    rows = [(10, f"{own[0]} {passage}"), (11, f"{passage}\n{own[1]}"), (12, f"kept  as\nit is {own[2]}"), *ODD]
    got = {r.doc_id: r for r in corpus_pipeline.cut_shared_passages(spark, documents(rows), folder).collect()}
    assert {i: got[i].text for i, _ in rows} == {10: own[0], 11: own[1]} | dict(rows[2:])
    assert got[10].n_chars == len(own[0]) and got[12].n_chars == 0


def test_sources_are_mixed_whole(spark, documents, folder):
    mixed = corpus_pipeline.mix_to_target_shares(spark, documents([(i, f"t{i}") for i in range(100, 500)] + ODD), folder)
    texts = dict([(i, f"t{i}") for i in range(100, 500)] + ODD)
    rows = mixed.collect()
    assert 300 < len(rows) < 500 and all(texts[r.doc_id] == r.text for r in rows)


def test_run_applies_all_stages(spark, folder, tokenizers):
    packed = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in packed.collect()}
    # Mixing leaves some clean documents out; no toxic one comes back.
    assert left and not any(i % 10 == 0 for i in left)
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n").alias("n")).first()
    assert filled.n <= 2048


def test_stages_on_empty_tables(spark, documents, folder, tokenizers):
    docs = documents([(1, "x")]).filter("doc_id = 2")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
