"""The pipeline over small tables that the test writes: each stage's decisions take effect, and clean documents stay."""

import random

import corpus_pipeline
from fleetflow.session import new_work_dir

DOCUMENTS = "doc_id long, text string, source string, lang string, bits int, number int"


def test_stages_drop_what_they_should(spark):
    # Insults and benchmark items made up for the test.
    rng = random.Random(21)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    clean = [prose(120) for _ in range(60)]
    item = prose(30)
    texts = [*clean, *(f"{prose(60)} you grobnik {prose(5)}" for _ in range(30)), clean[0], f"{prose(10)} {item}", None, "", " \n"]
    docs = [(i, t, "ab"[i % 2], None, i, 1) for i, t in enumerate(texts)] + [(None, prose(50), None, None, 1, 1)]
    tables = {
        "documents": spark.createDataFrame(docs, DOCUMENTS),
        "labels": spark.createDataFrame([(i, int(i >= 60)) for i in range(20, 80)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    root = new_work_dir(spark, "pipeline-tables")
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    kept = {}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.saved(stage(spark, docs, root), name)
        assert docs.columns == tables["documents"].columns
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["toxicity"] == {*range(60), *range(90, 95), None}
    assert kept["near_duplicates"] == {*range(60), 91, 92, None}
    assert kept["benchmark_decontamination"] == {*range(60), 92, None}

    ids = [r.doc_id for r in corpus_pipeline.run(spark, root).orderBy("start").collect()]
    assert ids == sorted(ids) and set(ids) <= set(range(60)) and len(ids) > 30

    tables["documents"].limit(0).write.parquet(f"{root}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        tables[name].write.parquet(f"{root}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{root}/none").count() == 0
