"""End-to-end pipeline tests on a corpus with injected defects. Insults and addresses are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyframe.operators.literals import inline_table
from tallyframe.storage.scratch import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import replace_random_words, random_words, text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN = set(range(200))
TOXIC = set(range(200, 240))
QUESTION = random_words(7000, 15)
INJECTED_DOCS = {
    300: text(random_words(1, 100)),
    301: text(replace_random_words(random_words(2, 100), 1, 1)),
    302: text(random_words(302, 50), QUESTION),
    303: text(random_words(303, 50), ["write to a@b.test"]),
    304: None,
    305: "",
    306: text(random_words(306, 60_000)),
    None: text(random_words(307, 50)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {
        i: text(random_words(i, 100), ["dolt"] * 2 * (i in TOXIC))
        for i in CLEAN | TOXIC
    } | INJECTED_DOCS
    sources = ["a", "b", None]
    rows = [
        (i, t, None, sources[(i or 0) % 3], t and len(t) or None)
        for i, t in texts.items()
    ]
    conflicting_columns = dict.fromkeys(
        ("score", "row", "key", "_key", "pii", "items", "size"), lit("own")
    )
    tables = {
        "documents": inline_table(spark, rows + rows[:3], SCHEMA).withColumns(
            conflicting_columns
        ),
        "labels": inline_table(
            spark,
            [(i, int(i in TOXIC)) for i in CLEAN | TOXIC],
            "doc_id bigint, toxic int",
        ),
        "benchmark": inline_table(
            spark, [(1, text(QUESTION))], "item_id bigint, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_defects(spark, folder):
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_per_stage = [TOXIC, {300, 301, 305}, {302}, set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage
    ):
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == original_df.dtypes
        assert (
            input_ids - {row.doc_id for row in docs_df.collect()} == dropped_ids
        ), name
    (redacted_row,) = docs_df.subtract(original_df).collect()
    assert redacted_row.text.endswith(
        "write to [EMAIL]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert docs_df.count() == len(CLEAN) + 4

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert_rows_equal(corpus_pipeline.run(spark, folder), mixed_df)
    word_count = sum(len((row.text or "").split()) for row in docs_df.collect())
    mixed_word_count = sum(len(row.text.split()) for row in mixed_df.collect())
    assert mixed_word_count == pytest.approx(1.5 * word_count, abs=2)


@pytest.mark.parametrize("stage, shuffles", [(1, 1), (2, 0), (4, 2)])
def test_stages_avoid_unnecessary_text_shuffles(
    spark, folder, spread_out, stage, shuffles
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    plan = get_physical_plan(corpus_pipeline.STAGES[stage][1](spark, docs_df, folder))
    exchange_column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert (
        sum(int(count) >= len(docs_df.columns) for count in exchange_column_counts)
        == shuffles
    )


def test_cli_resumes_after_last_completed_stage(spark, folder, tmp_path, monkeypatch):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    redaction_stage, mixing_stage = corpus_pipeline.STAGES[-2:]
    argv = [folder, f"{tmp_path}/shards", "--work-dir", f"{tmp_path}/work"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [redaction_stage, (mixing_stage[0], fail_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(redaction_stage[0], fail_stage), mixing_stage]
    )
    corpus_pipeline.main(argv)
    rows = spark.read.parquet(f"{tmp_path}/shards/shard=0").collect()
    assert rows and [row.position for row in rows] == list(range(len(rows)))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, table, folder, name, stage):
    assert stage(spark, table(SCHEMA, []), folder).collect() == []
