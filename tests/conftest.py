import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import write_raw_tables
from tillstar.session import build_session
from tillstar.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a daylight saving time zone. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def crash(monkeypatch):
    """``crash(name)`` makes the named table fail once after writing rows, either before or after publishing them."""
    original_publish = Table._publish

    def inject_failure(name: str, skip: int = 0, published: bool = False) -> None:
        failure_schedule = iter([False] * skip + [True])

        def failing_publish(table, *args):
            should_fail = table.path.endswith(f"/{name}") and next(
                failure_schedule, False
            )
            if published or not should_fail:
                original_publish(table, *args)
            if should_fail:
                raise OSError("crashed on purpose")

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
