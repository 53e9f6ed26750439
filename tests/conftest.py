import os
from pathlib import Path

import pytest

from tests import made_up
from tests.brute_force import ReferenceArchive
from threatsift.session import local_session


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        action="append",
        help="check the queries on this folder of TEST_DATA_DIR, or on 'made-up'; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "archive" in metafunc.fixturenames:
        names = metafunc.config.getoption("archive", None) or ["made-up", "sf0.001"]
        metafunc.parametrize("archive", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = local_session(4, "4g", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> ReferenceArchive:
    return ReferenceArchive(made_up.write_archive(tmp_path_factory.mktemp("archive")))


@pytest.fixture(scope="session")
def archive(request) -> ReferenceArchive:
    if request.param == "made-up":
        return request.getfixturevalue("odd_archive")
    return ReferenceArchive(request.getfixturevalue("sample_data") / request.param)
