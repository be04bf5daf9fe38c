"""The chained stages on a small corpus that the test makes up."""

import corpus_pipeline

PASSAGE = "a train leaves the old harbour at nine and meets the slow goods train near the third bridge"


def test_stages_drop_copies_and_benchmark_text(spark, scratch):
    documents = [
        (1, "Rain fell on the northern hills all week and the river rose by two metres", "a"),
        (2, "Rain fell on the northern hills all week and the river rose by two metres", "b"),
        (3, None, None),
        (4, f"Question: {PASSAGE}. When do they meet?", "c"),
        (5, "The bakery sells dark bread, and on Sundays small cakes with plum jam", "c"),
    ]
    tables = {
        "documents": (documents, "doc_id bigint, text string, source string"),
        "benchmark": ([("q1", PASSAGE)], "item_id string, text string"),
        "labels": ([], "doc_id bigint, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    packed = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    # 2 loses its only line to 1, and then stands for the empty texts; 4 is benchmark text.
    assert set(packed) == {1, 2, 5}
    assert packed[2].length == 1
    assert len({r.sequence_id for r in packed.values()}) == 1


def test_each_stage_on_odd_rows(spark, scratch):
    schema = "doc_id bigint, text string, n_lines int, n_dropped string, n_chars int, selected string, component_id int"
    good = "Rain fell on the northern hills all week and the river rose by two metres"
    rows = [(1, good, 77, "x", 5, "s", 1), (1, good, 77, "x", 5, "s", 1), (None, good, 78, None, 5, "s", 2),
            (2, good, 79, "y", 5, None, None), (3, PASSAGE, 80, "z", 5, "s", 3), (None, PASSAGE, 81, "z", 5, "s", 3)]
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(rows, schema)
    kept = {"quality": [77, 77, 78, 79, 80, 81], "line_dedup": [77, 77, 78, 79, 80, 81],
            "near_dedup": [77, 77, 78, 80, 81], "decontamination": [77, 77, 78, 79, 81]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        got = result.collect()
        assert sorted(r.n_lines for r in got) == kept[name], name
        assert all(r.n_dropped == {77: "x", 78: None, 79: "y"}.get(r.n_lines, "z") for r in got)
        assert stage(spark, docs.limit(0), scratch).collect() == []
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), scratch).collect() == []
