"""Fault injection for failing a job when it publishes a given table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from starloom.sources.tables import Table


@contextmanager
def stopping_at(
    table_name: str, published: bool = False
) -> Iterator[pytest.ExceptionInfo]:
    """Inject and expect a failure just before the table's rows are published (after, if `published`)."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, manifest) -> None:
        if table.name.endswith(f".{table_name}") and manifest.folders:
            if published:
                original_publish(table, manifest)
            raise OSError("power cut")
        original_publish(table, manifest)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ) as exc_info:
        patch.setattr(Table, "_publish", publish_or_fail)
        yield exc_info
