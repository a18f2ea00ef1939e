"""The corpus pipeline keeps clean documents and loses what each stage looks for."""

import random

import corpus_pipeline
from tidelake.llm import corpus


def test_stages_in_turn(spark, sf_small):
    docs = corpus.table(spark, sf_small, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, sf_small), "stage")
        assert docs.count() <= left, name
        left = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    rows = docs.collect()
    assert rows and all(r["exact"] and r["n_tokens"] == len(r["ids"]) // 4 for r in rows)
    assert len({r["doc_id"] for r in rows}) == len(rows)


def test_each_stage_takes_odd_and_missing_rows(spark, odd_dir):
    docs = corpus.table(spark, odd_dir, "documents")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, rows, odd_dir).count() <= rows.count()


def test_planted_documents_go_at_their_stage(spark, sf_small):
    # made-up documents: words of the corpus in new orders, with one thing planted in each
    docs = corpus.table(spark, sf_small, "documents")
    words = [w for r in docs.where("lang = 'en'").limit(50).collect() for w in r["text"].split()]
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = next(r["text"] for r in corpus.table(spark, sf_small, "benchmark").collect() if r["text"] and len(r["text"].split()) >= 12)
    copied, line, first = prose(300), prose(12), 10**9
    texts = [copied, copied + " " + prose(3), f"{prose(200)}\n{line}", f"{prose(200)}\n {line.upper()}", f"{prose(100)} {passage} {prose(100)}", "12 34 -- 56"]
    rows = [(first + i, t, None, "planted", len(t)) for i, t in enumerate(texts)]
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    gone = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, sf_small), "stage")
        left = {r["doc_id"] - first: r for r in docs.where(f"doc_id >= {first}").collect()}
        gone |= {i: name for i in range(len(texts)) if i not in left and i not in gone}
        if name == "line de-duplication":
            assert left[2]["text"] == texts[2] and left[3]["text"] == texts[3].split("\n")[0]
    assert gone == {5: "language identification", 1: "near-duplicate removal", 4: "benchmark decontamination"}
