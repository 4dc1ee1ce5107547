"""Inject a job failure after data is written but before its commit marker is recorded."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from candlewick.sources import markers


@contextmanager
def stopping_before(marker: str) -> Iterator[None]:
    """Fail any marker write whose location contains ``marker`` and assert that the block raises."""
    original_write_marker = markers.write_marker

    def write_or_fail(spark, location: str, content: dict) -> None:
        if marker in location:
            raise RuntimeError("stopped on purpose")
        original_write_marker(spark, location, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(markers, "write_marker", write_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
