import corpus_pipeline
from pricelab.llm.storage import table


def test_stages_keep_clean_documents(spark, tables_dir):
    columns = table(spark, tables_dir, "documents").columns
    docs = table(spark, tables_dir, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, tables_dir).toArrow())
        after = docs.count()
        assert 0 < after <= before, name
        before = after
        assert docs.columns[: len(columns)] == columns
    assert docs.filter("n_tokens <> size(token_ids)").isEmpty()


def test_odd_rows(spark, tables_dir):
    schema = table(spark, tables_dir, "documents").schema
    # Made up for the test: nulls in every column, an empty text, a repeated row.
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "a b c", None, "s", None), (3, "a b c", None, "s", None), (None, "x", "en", None, 1)]
    for _, stage in corpus_pipeline.STAGES:
        for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
            assert stage(spark, docs, tables_dir).count() <= docs.count()
