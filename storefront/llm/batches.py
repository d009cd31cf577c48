"""Running Python over one column of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows handed on at once; a batch of very long texts then stays small enough.
ROWS = 1000

# What a Python worker has built, by key; workers serve many tasks, also of other operators.
_BUILT: dict[Any, Any] = {}

# Things built that a worker keeps; the oldest makes room for a new one.
KEPT = 2

# What an entry of a ``Memory`` takes besides its key and value, about.
ENTRY_BYTES = 200


def read_bytes(path: str) -> bytes:
    """A small file that is present where the driver runs, such as a vocabulary."""
    with open(path, "rb") as file:
        return file.read()


def once(key: Any, build: Callable[[], Any]) -> Any:
    """``build()``, kept for later tasks of the same Python worker."""
    if key not in _BUILT:
        while len(_BUILT) >= KEPT:
            del _BUILT[next(iter(_BUILT))]
        _BUILT[key] = build()
    return _BUILT[key]


class Memory(dict):
    """Results remembered by their input, both of texts or bytes; forgotten when they take more
    than ``most`` bytes."""

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most = most
        self.held = 0

    def keep(self, key: str | bytes, value: bytes) -> bytes:
        self.held += ENTRY_BYTES + len(key) + len(value)
        if self.held > self.most:
            self.clear()
            self.held = 0
        self[key] = value
        return value


def map_column(df: DataFrame, source: str, targets: str, worker: Callable[[], Callable[[Any], Any]],
               key: Any = None, keep: bool = False, together: bool = False) -> DataFrame:
    """Add the columns that ``targets`` declares (names and types, as in ``"size long"``): a
    function of ``source``, which is dropped unless ``keep``.

    The function returns one value, or a tuple if there are several targets.  ``worker``
    builds it: once in each Python worker if there is a ``key`` to remember it by, else in
    each task.  If ``together``, it takes a list of values and returns one of results.  A
    null is passed as an empty value.  Existing columns named like a target are replaced.
    """
    added = T.StructType.fromDDL(targets)
    binary = isinstance(df.schema[source].dataType, T.BinaryType)
    kept = [f for f in df.schema if f.name not in added.names and (keep or f.name != source)]
    schema = T.StructType([*kept, *added])
    kinds = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = once(key, worker) if key else worker()
        empty = b"" if binary else ""
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                given = [x or empty for x in batch.column(source).to_pylist()]
                values = function(given) if together else list(map(function, given))
                columns = zip(*values, strict=True) if len(kinds) > 1 else [values]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept),
                     *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                    names=schema.names)

    return df.mapInArrow(run, schema)
