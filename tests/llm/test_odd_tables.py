"""Every operator and stage on tables with clashing column names, nulls, repeats and long texts.

All texts and labels are made up for the tests.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from picforge.llm import (byte_bpe, divergence, packing, page_text, randomness, sharding,
                          shingle_join, token_counts, toxicity)

# Names that the operators use for columns of their own.
CLASHING = ["Kept", "n_words", "score", "density", "spans", "set_key", "values", "group", "probe",
            "component_id", "row", "bucket", "place", "c0", "a1", "piece", "block", "host", "path",
            "count", "odd.name", "with `tick`"]
COMMON = "the of and to in a is that it was for on are with as at by from this have".split()
OTHERS = ["".join(random.Random(i).choices("etaoinshrdlu", k=4 + i % 6)) for i in range(400)]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(COMMON if rng.random() < 0.5 else OTHERS) for _ in range(n))


@pytest.fixture(scope="module")
def table(spark):
    texts = [prose(i, 150 + i) for i in range(60)]
    rows = list(enumerate(texts))
    rows += [rows[3], rows[3], (60, texts[4]), (61, texts[5] + " end"), (62, None), (63, ""),
             (None, prose(99, 200)), (None, None), (64, prose(64, 60_000)),
             (65, texts[7] + " password: hunter2222")]
    docs = spark.createDataFrame([(i, t, None if i == 8 else "en", None if t is None else len(t))
                                  for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(f"{i}-"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                              .alias(name) for i, name in enumerate(CLASHING)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, None, i % 2) for i in range(4)] + [(None, 1, 1), (5, 1, None)],
                          "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    return path


def operators():
    folder = os.environ["TOKENIZER_DIR"]
    return {
        "shards": sharding.shuffled_shards,
        "quality": lambda d: divergence.with_quality(d, divergence.language_references(d)),
        "packing": lambda d: packing.pack_best_fit(packing.token_pieces(
            d, folder + "/byte_bpe_50k.json")).where("start = 0"),
        "secrets": randomness.with_secret_spans,
        "near copies": shingle_join.document_groups,
        "token counts": lambda d: token_counts.with_token_counts(d, folder + "/word_bpe_49k.json"),
        "token ids": lambda d: byte_bpe.with_token_ids(d, folder + "/byte_bpe_50k.tiktoken"),
        "toxicity": lambda d: toxicity.with_toxicity(d, toxicity.Lexicon({"grob": 2.0}, 1.0, -3.0)),
        "page text": lambda d: page_text.with_main_text(d, html="text", url="lang", name="main"),
    }


@pytest.mark.parametrize("name", operators())
def test_operators_keep_rows_and_other_columns(table, name):
    result = operators()[name](table)
    rows = result.collect()
    ids = sorted(str(r.doc_id) for r in rows)
    assert ids == sorted(str(r.doc_id) for r in table.select("doc_id").collect())
    if "odd.name" in result.columns:
        at = CLASHING.index("odd.name")
        assert all(r["odd.name"] == f"{at}-{'' if r.doc_id is None else r.doc_id}" for r in rows)
    else:
        assert name == "near copies"


def test_stages_keep_columns_and_clean_documents(spark, table, folder):
    before = {(r.doc_id, r.text): r for r in table.collect()}
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        assert docs.schema.simpleString() == table.schema.simpleString(), name
        if name != "secrets":
            assert all(before[r.doc_id, r.text] == r for r in docs.collect()), name
    rows = docs.collect()
    # 60 repeats 4, 61 and 65 are near copies of 5 and 7; 62, 63 and a null row have no words.
    assert sorted(str(r.doc_id) for r in rows) == sorted(map(str, [*range(60), None, 64]))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("start = 0").count() == len(rows)


def test_stages_on_an_empty_table(spark, table, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), folder).collect() == [], name
