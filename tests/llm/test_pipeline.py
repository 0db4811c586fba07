import random
from collections import Counter

import corpus_pipeline
from fitloom.plans.partitioning import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "blarg" is a placeholder toxic token.
    rng = random.Random(10)
    clean = [generate_words(rng, 150) for _ in range(90)]
    boilerplate = generate_words(rng, 60)
    toxic = [
        generate_words(rng, 70) + ["blarg"] + generate_words(rng, 70) for _ in range(30)
    ]
    duplicates = [clean[0], apply_random_edits(rng, clean[1], 1)]
    with_boilerplate = [generate_words(rng, 100) + boilerplate for _ in range(3)]
    texts = [
        " ".join(words) for words in clean + toxic + duplicates + with_boilerplate
    ] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    docs_df = documents(spark, [*rows, rows[5], (None, "no id", "a")], "source string")
    labels_df = create_local_frame(
        spark, [(doc_id, int(doc_id >= 90)) for doc_id in range(20, 112)], LABEL_SCHEMA
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    stage_outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df.collect())
    non_toxic, deduped, substring_deduped, mixed, packed = stage_outputs

    assert {row.doc_id for row in non_toxic} == {
        *range(90),
        *range(120, len(texts)),
        None,
    }
    assert sorted(row.doc_id for row in deduped) == [
        *range(90),
        *range(122, len(texts)),
    ]
    changed = {
        row.doc_id: split_words(row.text)
        for row in substring_deduped
        if row.text != texts[row.doc_id]
    }
    assert len(substring_deduped) == len(deduped) and changed == {
        123: with_boilerplate[1][:100],
        124: with_boilerplate[2][:100],
    }
    assert set(mixed) < set(substring_deduped) and set(Counter(mixed).values()) == {
        1,
        2,
    }
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, [], "source string").write.parquet(f"{tmp_path}/documents.parquet")
    create_local_frame(spark, [], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
