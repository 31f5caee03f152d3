import pytest

from cartorio.operators import joins


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the large-corpus code paths: disable size-based broadcasts and enable hot-key salting."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "SALTING_FLOOR_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)


@pytest.fixture(params=[False, True], ids=["small", "as_if_large"])
def is_large(request):
    if request.param:
        request.getfixturevalue("nothing_is_small")
    return request.param
