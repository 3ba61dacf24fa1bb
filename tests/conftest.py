import os
import random

import pytest
from orecart.session import get_session
from orecart.sources.tables import SCHEMAS
from tests.odd_tables import TABLES, make_posting_row
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    local_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = get_session("orecart tests", "local[*]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def fraud_dir(spark, tmp_path_factory):
    """Write synthetic postings in which only the description predicts fraud, plus the edge-case postings."""
    rng = random.Random(7)
    vocabularies = (
        "ledger audit invoice payroll budget".split(),
        "wire cash instant fee prize".split(),
    )
    postings = []
    for i in range(1500):
        is_fraud = i < 90
        words = rng.choices(vocabularies[is_fraud], k=8) + rng.choices(
            vocabularies[not is_fraud], k=2
        )
        title = rng.choice(["Clerk", "Senior Clerk", "Agent"])
        postings.append(
            make_posting_row(
                f"p{i}",
                title=title,
                description=" ".join(words),
                fraudulent=str(int(is_fraud)),
            )
        )
    tables = {
        "job_postings": postings + TABLES["job_postings"],
        "stop_words": TABLES["stop_words"],
    }
    return write_tables(tmp_path_factory.mktemp("fraud"), **tables)
