from types import FunctionType

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    """Fail any test whose serialized tasks require zonetrail to be installed on executors."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def validating_reducer(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, type | FunctionType):
            module = getattr(value, "__module__", None) or ""
            assert not module.startswith(
                "zonetrail"
            ), f"a task would have to import {module}"
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", validating_reducer)
