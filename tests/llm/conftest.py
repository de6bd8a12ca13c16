import random

import pytest

from gustline.llm import lookups


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast lookups so the operators use the same join strategy as on a large corpus."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", -1)
