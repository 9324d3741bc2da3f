"""Fault injection for failing a job at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from gridsentry.schemas import Table
from gridsentry.sources.store import Transaction

FAILURE_MESSAGE = "made-up failure"


@contextmanager
def failing_after_writing(table: Table) -> Iterator[None]:
    """Inject and expect a failure after the files for ``table`` are written, before the commit."""
    original_append = Transaction.append

    def append_and_fail(txn: Transaction, target_table: Table, *args, **kwargs):
        parts = original_append(txn, target_table, *args, **kwargs)
        if target_table is table:
            raise OSError(FAILURE_MESSAGE)
        return parts

    with mock.patch.object(Transaction, "append", append_and_fail):
        with pytest.raises(Exception, match=FAILURE_MESSAGE):
            yield
