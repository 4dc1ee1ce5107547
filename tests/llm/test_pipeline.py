"""The documents defined in this module, including their addresses, are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm.pii.patterns import find_rule_based_spans
from candlewick.runtime import materialized
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
)


def documents(spark, rows):
    null_string = F.lit(None).cast("string")
    columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return create_docs_df(spark, rows).withColumns(columns)


def test_each_stage_processes_previous_stage_output(spark, small_market):
    (benchmark_text,) = read_sample_rows(small_market, "benchmark", "text")[0]
    rows = [
        (1, generate_text(1, 200)),
        (2, "spam " * 100),
        (3, generate_text(1, 200).replace("\n", " \n")),
        (4, f"{generate_text(4, 100)} {benchmark_text}"),
        (5, f"{generate_text(5, 100)} Write to kim@example.org today."),
    ]
    docs, ids_by_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialized(stage(spark, docs, small_market))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    redacted = docs.filter("doc_id = 5").first()
    assert redacted.text.endswith("to [EMAIL] today.") and redacted.n_chars == len(
        redacted.text
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_docs()], ids=["none", "odd"])
@pytest.mark.parametrize(
    ("stage", "kept_rows"),
    [
        (corpus_pipeline.filter_quality, 5),
        (corpus_pipeline.deduplicate, 8),
        (corpus_pipeline.decontaminate, 12),
        (corpus_pipeline.redact, 12),
    ],
)
def test_stages_preserve_schema_on_empty_and_edge_case_input(
    spark, small_market, stage, kept_rows, rows
):
    docs = documents(spark, rows)
    result = stage(spark, docs, small_market)
    assert result.dtypes == docs.dtypes
    assert len(result.collect()) == (kept_rows if rows else 0)


@pytest.mark.parametrize("rows", [[], make_edge_case_docs()], ids=["none", "odd"])
def test_mixing_samples_only_non_blank_documents(spark, small_market, rows):
    mixed = corpus_pipeline.mix(spark, documents(spark, rows), small_market).collect()
    assert {row[:2] for row in mixed} <= {row for row in rows if (row[1] or "").strip()}


def test_cli_runs_pipeline_end_to_end(spark, small_market, tmp_path):
    corpus_pipeline.main([small_market, str(tmp_path)])
    output_rows = spark.read.parquet(str(tmp_path)).collect()
    texts = [row.text for row in output_rows if row.copy == 1]
    benchmark_items = [
        text for (text,) in read_sample_rows(small_market, "benchmark", "text")
    ]
    assert len(output_rows) > len(texts) == len(set(texts)) > 80
    assert not any(
        find_rule_based_spans(text) or any(item in text for item in benchmark_items)
        for text in texts
    )
