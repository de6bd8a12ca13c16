"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from gustline.storage.folder import Folder


@contextmanager
def stopped_before_publishing(folder: str, after: int = 0) -> Iterator[None]:
    """Allow `after` publishes to `folder`, fail just before the next one, and assert that the block raises."""
    original_publish = Folder.publish
    remaining_publishes = [None] * after

    def publish_or_fail(self: Folder, name: str, content: bytes):
        if f"/{folder}/" in f"{self.path}/":
            if not remaining_publishes:
                raise RuntimeError("stopped on purpose")
            remaining_publishes.pop()
        return original_publish(self, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield
