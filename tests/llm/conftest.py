import os

import pytest

from pricelab.llm.storage import table


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def documents(spark, tables_dir):
    return table(spark, tables_dir, "documents").select("doc_id", "text").collect()
