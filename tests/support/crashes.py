"""Inject a streaming query failure between a table write and its checkpoint commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from dockcast.sources.table import Table


@contextmanager
def crash_after(
    write: str, table_class: type = Table, table_name: str = ""
) -> Iterator[None]:
    """Raise after the first call to the method named by ``write`` and assert that the stream in the block fails.

    If ``table_name`` is given, only tables whose path ends with it trigger the failure.
    """
    original_method = getattr(table_class, write)

    def write_and_crash(table, *args):
        result = original_method(table, *args)
        if table.path.endswith(table_name):
            raise ConnectionError("the machine is gone")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(table_class, write, write_and_crash)
        yield
