"""The whole chain from documents to packed sequences on small made-up tables."""

import random

import corpus_pipeline

from .test_corpus import edited, prose

BENCHMARK = "A train leaves with 40 people and another 15 people get on at the station near the old river"


def test_every_stage_takes_effect(spark, scratch):
    # Made-up texts: clean ones, toxic ones with an invented insult, copies, a near copy, a leak, nulls and repeated rows.
    clean = [(k, prose(k, 60 if k < 40 else k % 5), "en") for k in range(90)]
    toxic = [(100 + k, prose(100 + k, 40) + " vile" * random.Random(k).randrange(1, 4), "en") for k in range(20)]
    odd = [(200, clean[0][1], "en"), (201, edited(clean[1][1], [3]), None), (202, f"Before it. {BENCHMARK}.", "en"), (203, None, None), (204, "", "en"), clean[2], (None, clean[3][1], "en"), (None, "only here", "en"), (5, "another text under a known id", "en")]
    spark.createDataFrame(clean + toxic + odd, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 100)) for i, _, _ in clean + toxic], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    whole = [r for r in pieces if r.start == 0]
    kept = sorted(-1 if r.doc_id is None else r.doc_id for r in whole)
    # One of each pair of near copies stays; which one does not matter.  Short texts repeat each other.
    assert len({1, 201} & set(kept)) == 1
    assert [i for i in kept if i < 40 and i != 1] == sorted([-1, 0, *range(2, 40), 5])
    assert not [i for i in kept if 100 <= i < 201 or i == 202]
    assert len([r for r in whole if r.doc_tokens == 1]) == 1
    assert sum(r.length for r in pieces) == sum(r.doc_tokens for r in whole)
