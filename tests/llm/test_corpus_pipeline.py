"""Tests that each corpus pipeline stage operates on the previous stage's output."""

from pyspark.sql import functions as F

import corpus_pipeline
from tablescope.llm.jaccard import JaccardJoin
from tablescope.sources.tables import load_table
from tests.support import assert_rows, collect_tuples


def test_each_stage_applies_to_previous_output(spark, corpus):
    docs_df = load_table(spark, corpus, "documents").withColumns(
        {"score": F.lit("a"), "selected": F.lit("b")}
    )
    duplicates_df = docs_df.filter("doc_id < 5")
    stage_dfs = [
        docs_df.union(duplicates_df).union(
            duplicates_df.withColumn("doc_id", F.lit(None))
        )
    ]
    original_conf = spark.conf.getAll
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(spark, stage_dfs[-1], corpus))
        assert spark.conf.getAll == original_conf
    _, identified_df, deduplicated_df, mixed_df, packed_df = stage_dfs
    for input_df, output_df in zip(stage_dfs, stage_dfs[1:-1], strict=False):
        assert output_df.columns == docs_df.columns
        assert 0 < output_df.count() < input_df.count()
        assert output_df.exceptAll(input_df).isEmpty()
    component_ids_df = (
        JaccardJoin(identified_df).components().select("component_id").distinct()
    )
    assert_rows(deduplicated_df.select("doc_id"), collect_tuples(component_ids_df))
    assert_rows(
        packed_df.filter("start = 0").select("doc_id"),
        collect_tuples(mixed_df.select("doc_id")),
    )


def test_handles_empty_corpus(spark, corpus, tmp_path):
    load_table(spark, corpus, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
