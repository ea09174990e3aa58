"""End-to-end pipeline tests on a corpus seeded with known cases. All insults, junk text and PII are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import INSULTS, generate_prose, insert_words

SCHEMA = "doc_id bigint, text string, lang string, score string, n_chars bigint"
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
JUNK, TOXIC, COPY, NEAR_COPY, PRIVATE, LONG, REPEATED = range(1_000, 1_007)


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "theirs", text and len(text) or None)
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rng, texts, labels = Random(1), [], []
    for doc_id in range(400):
        is_high_quality = doc_id % 5 > 0
        is_toxic = doc_id % 7 == 0
        text = insert_words(
            rng,
            generate_prose(rng, rng.randrange(100, 300)),
            rng.sample(INSULTS, 3 * is_toxic),
        )
        texts.append((doc_id, text if is_high_quality else " | ".join(text.split())))
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    texts += [
        (JUNK, " | ".join(generate_prose(rng, 90).split())),
        (TOXIC, f"{generate_prose(rng, 900)} You 5tup1d m0r0n and l0ser."),
        (COPY, texts[1][1]),
        (NEAR_COPY, texts[2][1] + " And so on."),
        (PRIVATE, f"{generate_prose(rng, 150)} Write to kim@example.org now."),
        (LONG, generate_prose(rng, 20_000)),
        *[(REPEATED, generate_prose(rng, 100))] * 2,
        (None, generate_prose(rng, 100)),
    ]
    return write_tables(spark, tmp_path, texts, labels), dict(texts)


def test_each_stage_affects_only_expected_documents(
    spark, planted, tmp_path, tokenizer_dir
):
    data_dir, texts = planted
    docs = source = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source.dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs.collect()

    ids = {name: {row.doc_id for row in rows} for name, rows in stage_outputs.items()}
    assert texts.keys() - ids["quality"] == {*range(0, 400, 5), JUNK}
    assert ids["quality"] - ids["toxicity"] == {*range(0, 400, 7), TOXIC} & ids[
        "quality"
    ] | {TOXIC}
    assert ids["toxicity"] - ids["near_duplicates"] == {COPY, NEAR_COPY}
    assert (
        len(stage_outputs["pii"]) == len(ids["near_duplicates"])
        and ids["packing"] == ids["pii"]
    )
    texts[PRIVATE] = texts[PRIVATE].replace("kim@example.org", "[EMAIL]")
    for row in stage_outputs["pii"]:
        assert (row.text, row.n_chars, row.score) == (
            texts[row.doc_id],
            len(row.text),
            "theirs",
        )


@pytest.mark.parametrize("texts", [[], [(1, None), (2, ""), (None, None)]])
def test_pipeline_handles_empty_and_null_input(spark, tmp_path, tokenizer_dir, texts):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "9m")
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts, []))
    assert [row.length for row in result.collect()] == [1] * len(texts)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "9m"
