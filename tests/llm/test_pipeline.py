"""Each pipeline stage applies its filters and edits, and clean documents pass every stage."""

import corpus_pipeline
from marquee.llm.frames import checkpoint
from marquee.sources.scratch import create_literal_df
from tests.llm.support import index_by_id, replace_words, generate_words
from tests.support import values

INPUT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_inputs(spark, path, texts: list[tuple], benchmark_text: str) -> str:
    rows = [(id, text, None, "site", len(text or "")) for id, text in texts]
    docs = create_literal_df(spark, rows, INPUT_SCHEMA).selectExpr(
        "*", "false AS kept", "7 AS others"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    benchmark = create_literal_df(
        spark, [(0, benchmark_text)], "item_id BIGINT, text STRING"
    )
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean_texts = {id: " ".join(generate_words(id, 120)) for id in range(12)}
    benchmark_text = " ".join(generate_words(50, 15))
    # The password is fake test data.
    texts = [(id, f"{text}\nShare this page") for id, text in clean_texts.items()] + [
        (20, "too short"),
        (21, "again and " * 40),
        (22, None),
        (23, clean_texts[0]),
        (24, " ".join(replace_words(generate_words(1, 120), 60))),
        (25, " ".join([*generate_words(25, 40), benchmark_text])),
        *[(26, " ".join([*generate_words(26, 40), "password: correcthorse"]))] * 2,
        (None, " ".join(generate_words(27, 40))),
    ]
    input_dir = write_inputs(spark, tmp_path, texts, benchmark_text)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, removed_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = set(values(docs, "doc_id"))
        docs = checkpoint(stage(spark, docs, input_dir))
        removed_ids.append(ids_before - set(values(docs, "doc_id")))
        assert docs.dtypes == input_dtypes
    assert removed_ids == [{20, 21, 22}, {23, 24, None}, {25}, set()]

    expected = clean_texts | {
        26: " ".join([*generate_words(26, 40), "password: [SECRET]"])
    }
    assert values(docs) == [
        (id, t, None, "site", len(t), False, 7) for id, t in expected.items()
    ]
    assert (
        index_by_id(corpus_pipeline.pack_sequences(spark, docs, input_dir)).keys()
        == expected.keys()
    )


def test_returns_empty_result_when_first_stage_drops_all_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, [(1, "")], "item")
    )
    assert packed_df.isEmpty()
    assert packed_df.columns[-2:] == ["sequence_id", "offset"]
