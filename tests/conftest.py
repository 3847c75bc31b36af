import os

import pytest

from anchorline.session import create_local_session
from tests.made_up import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample():
    """A source folder with a few hundred admissions."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample():
    """A source folder with enough admissions to evaluate a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A source folder with skewed keys and every data quality issue the sources may have."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A source folder whose tables have no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
