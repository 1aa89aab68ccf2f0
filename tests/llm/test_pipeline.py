"""A small made-up corpus through all stages of the pipeline."""

import os

from test_corpus_jobs import prose, tokenizer_file

import corpus_pipeline


def test_each_stage_takes_out_its_own(spark, scratch_dir, monkeypatch):
    tokenizer_file("piece_bpe_32k.model")
    # "zoggle" stands for an insult.
    texts = {i: prose(i, 60) + (" You zoggle there." if i % 3 == 0 else "") for i in range(1, 121)}
    clean = [i for i in texts if i % 3]
    line, item = "This made-up line stands in two documents.", prose(500, 30)
    texts |= {
        200: prose(200, 80) + "\n" + line,
        201: prose(201, 80) + "\n" + line,
        202: prose(202, 90),
        203: prose(202, 90).replace(" ", "  "),  # the same words, so the same fingerprint
        204: prose(204, 50) + " " + item,
    }
    tables = {
        "documents": ([(i, t, "en", "made-up", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 3 == 0)) for i in range(1, 121)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    kept = {}
    saved = corpus_pipeline.saved

    def remember(docs, name):
        kept[name] = saved(docs, name)
        return kept[name]

    monkeypatch.setattr(corpus_pipeline, "saved", remember)
    result = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = [{r["doc_id"] for r in stage.select("doc_id").collect()} for stage in kept.values()]
    assert ids[0] == {*clean, 200, 201, 202, 203, 204}
    lines = {r["doc_id"]: r for r in kept["line-dedup"].filter("doc_id in (200, 201)").collect()}
    assert lines[200]["text"] == texts[200] and lines[201]["text"] == prose(201, 80)
    assert lines[201]["n_chars"] == len(prose(201, 80))
    assert ids[1] - ids[2] == {203} and ids[2] - ids[3] == {204} and ids[4] == ids[3]
    assert all(r["lossless"] for r in result) and {r["doc_id"] for r in result} == {*clean, 200, 201, 202}
