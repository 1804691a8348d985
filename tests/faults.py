"""Fault injection for interrupting a job at critical points."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from ledger_risk.sources.batch_tables import BatchTable

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between the table's write and commit, and assert that the block raises."""
    original_commit = BatchTable.commit

    def failing_commit(table: BatchTable, *args: object) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError(STOP_MESSAGE)
        original_commit(table, *args)

    with patch.object(BatchTable, "commit", failing_commit):
        with pytest.raises(RuntimeError, match=STOP_MESSAGE):
            yield
