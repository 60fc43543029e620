"""Test the pipeline end to end on a synthetic corpus with one injected defect per stage."""

import corpus_pipeline
from lakeweir.llm.__main__ import main
from lakeweir.llm.token_files import read_tokens
from lakeweir.sources.scratch import create_literal_df
from tests.llm.support import (
    collect_by_doc_id,
    create_corpus_df,
    apply_random_edits,
    generate_text,
)
from tests.support.frames import session_settings


def test_each_stage_filters_expected_documents_from_previous_output(
    spark, tmp_path, monkeypatch
):
    clean = dict(enumerate(generate_text(n, 200) for n in range(80)))
    benchmark_item = generate_text(500, 30)
    low_quality = {100: "buy now " * 50, 101: None}
    duplicates = {102: clean[3], 103: apply_random_edits(clean[4], 2, 1)}
    contaminated = {
        104: f"{generate_text(501, 90)} {apply_random_edits(benchmark_item, 1, 1)} {generate_text(502, 90)}"
    }
    create_corpus_df(
        spark, clean | low_quality | duplicates | contaminated
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(
        spark, [(1, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    stage_input_ids = []

    def record_inputs(stage):
        def wrapper(spark, docs_df, data_dir):
            stage_input_ids.append(set(collect_by_doc_id(docs_df.select("doc_id"))))
            return stage(spark, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    with session_settings(
        spark, {corpus_pipeline.TOKEN_OUTPUT_SETTING: f"{tmp_path}/out"}
    ):
        result = collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)))

    assert [
        before - after
        for before, after in zip(stage_input_ids[:3], stage_input_ids[1:])
    ] == [set(low_quality), set(duplicates), set(contaminated)]
    assert stage_input_ids[4] < set(clean) and 25 < len(stage_input_ids[4]) < 55
    assert (
        set(result)
        == set(collect_by_doc_id(read_tokens(spark, f"{tmp_path}/out")))
        == stage_input_ids[4]
    )


def test_cli_runs_single_plan(spark, tmp_path):
    create_corpus_df(spark, ["All rights reserved."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "license_statements",
            "--data-dir",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
