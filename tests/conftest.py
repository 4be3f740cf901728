import os

import pytest

from adledger.session import local_session


def data_root(scale: str) -> str:
    """Landed tables of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="adledger-tests")
    yield session
    session.stop()
