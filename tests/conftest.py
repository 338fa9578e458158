import os
import tempfile

import pytest

from cardflow.session import build_session
from cardflow.sources.tables import CardTables


def data_dir(name: str) -> str:
    """A folder of card tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardflow-tests-")
    session = build_session(
        "local[4]",
        app_name="cardflow-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(spark, request):
    """A folder of card tables and the rows of each table."""
    tables = CardTables.load(spark, data_dir(request.param))
    return data_dir(request.param), {n: getattr(tables, n).collect() for n in CardTables.NAMES}
