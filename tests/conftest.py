import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    import tempfile

    from pagelens.session import build_session
    # Catalog tables written by the tests go to a fresh scratch folder, not the working directory.
    warehouse = tempfile.mkdtemp(prefix="pagelens-test-warehouse-")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra_conf={"spark.sql.warehouse.dir": warehouse})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
