"""The stages from raw documents to sequences, on small made-up documents with odd ids, names and copies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "amber brook cedar dune ember fern grove haze inlet jetty kelp loam marsh north opal pine quartz ridge shoal tide".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bits string, copies string"


def documents(seed=5, n=120):
    rng = np.random.default_rng(seed)
    texts = [(i, " ".join(rng.choice(WORDS, int(rng.integers(20, 90)))) + ".") for i in range(n)]
    texts += [(500, texts[3][1]), (501, texts[4][1] + " end"), (502, "shared line of words\nown words here"), (503, "shared line of words\nother text"),
              (504, None), (505, ""), (None, texts[5][1]), (None, "nobody has this text but two rows"), (None, "nobody has this text but two rows"), texts[7]]
    return [(i, text, "en", "ab"[k % 2], len(text or ""), "size", "bits", "copies") for k, (i, text) in enumerate(texts)]


def test_stages_keep_what_they_should(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(pipeline.STAGES)
    run = lambda name, docs: stages[name](spark, docs, str(tmp_path))

    fluent = run("quality classifier", docs)
    assert fluent.columns == docs.columns and fluent.count() > 0.9 * docs.count()
    assert {(r["size"], r["bits"], r["copies"]) for r in fluent.collect()} == {("size", "bits", "copies")}

    cut = {r["doc_id"]: r for r in run("line dedup", docs).where("doc_id > 499").collect()}
    assert (cut[500]["text"], cut[502]["text"], cut[503]["text"], cut[504]["text"]) == ("", "shared line of words\nown words here", "other text", "")
    assert cut[503]["n_chars"] == len("other text") and cut[503]["size"] == "size"

    single = run("n-gram Jaccard join", docs)
    ids = [r["doc_id"] for r in single.collect()]
    assert sorted(i for i in ids if i is not None) == [*range(120), 502, 503, 504, 505]
    assert [r["text"] for r in single.where("doc_id is null").collect()] == ["nobody has this text but two rows"]

    mixed = run("mixing sources to target weights", single)
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert mixed.columns == docs.columns and words["a"] > 1.5 * words["b"]
    assert {r["size"] for r in mixed.select("size").collect()} == {"size"}
    packed = run("packing", mixed)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty() and packed.count() >= mixed.count()
