import os

import pandas as pd
import pytest

from pricelab.llm import fm, queries, quality, toxicity
from pricelab.llm.storage import table


@pytest.fixture(scope="module")
def larger_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("query, label, least", [(queries.toxicity_scores, "toxic", 0.98), (queries.quality_scores, "quality", 0.98)])
def test_held_out_accuracy(spark, larger_tables, query, label, least):
    scored = query(spark, larger_tables)
    assert scored.count() == table(spark, larger_tables, "documents").count()
    right = scored.filter("held_out").join(table(spark, larger_tables, "labels"), "doc_id").selectExpr(f"avg(int(predicted = {label}))").first()[0]
    assert right >= least


def test_pairs_of_terms_are_learnt():
    # Made up for the test: only both words together are labelled 1, which no sum of single weights can tell.
    texts = ["apple pear", "apple plum", "grape pear", "grape plum"] * 50
    sample = pd.DataFrame({"text": texts, "label": [1, 0, 0, 1] * 50})
    model = fm.fit(sample, fm.Inputs(quality.word_term), rounds=400)
    import pyarrow as pa

    scores = [s for part in model.score([pa.array(texts[:4])]) for s in part.to_pylist()]
    assert [round(s) for s in scores] == [1, 0, 0, 1]


def test_odd_texts_get_scores(spark):
    # Made up for the test: nulls, blanks, repeats, very long texts.
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "idiot " * 50_000, 0), (5, "x", 0), (5, "x", 0), (None, "no id", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(4, 1), (5, 0), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for label_rows in (labels, labels.limit(0)):
        for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
            got = score(df, fit(fm.sampled(df, label_rows, "toxic"))).collect()
            assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
            assert score(df.limit(0), fit(fm.sampled(df, label_rows, "toxic"))).collect() == []
