import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def self_contained_task_code(monkeypatch):
    """Fail on task code that would need the library to be installed on the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, function):
        pickled = original_dumps(serializer, function)
        assert not re.findall(rb"millrace\.(?!llm)[a-z_.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
