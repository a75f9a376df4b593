"""What Python tasks of this subpackage share: memory that outlives a task, and values cached by word."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable


def worker_memory() -> dict:
    """A dictionary that lives as long as this Python worker process.

    Functions shipped by value get fresh module globals in every task, so
    models and caches worth keeping between tasks are held here instead.
    """
    name = "firegrid_worker_memory"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def remembered(key, build: Callable):
    """``build()``, done once per worker process and key."""
    memory = worker_memory()
    if key not in memory:
        memory[key] = build()
    return memory[key]


def give_back_memory() -> None:
    """Return freed memory to the system: between tasks a worker waits beside its executor's heap."""
    import ctypes

    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


class WordCache(dict):
    """Values of words, each computed once and kept while memory allows.

    Texts repeat most of their words, so looking a word up is far cheaper
    than encoding it again.  ``compute`` takes a list of new words and returns
    their values.  The cache starts anew beyond ``limit`` words, which bounds
    a worker's memory and never changes a value.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 800_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word: str):
        value = self[word] = self.compute([word])[0]
        return value

    def learn(self, texts_words: list[list[str]]) -> None:
        """Make sure that every word of these texts has its value."""
        if len(self) > self.limit:
            self.clear()
        new = list(set().union(*texts_words).difference(self))
        if new:
            self.update(zip(new, self.compute(new)))


def slices_of_text(batches, text: int, most: int = 4_000_000):
    """Rows of Arrow batches as lists by column, some megabytes of text at a time.

    ``text`` is the column whose characters count; a slice ends with the text that fills it.
    """
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        begin = size = 0
        for at, value in enumerate(columns[text]):
            size += len(value or "")
            if size >= most or at == batch.num_rows - 1:
                yield [column[begin : at + 1] for column in columns]
                begin, size = at + 1, 0


def with_python_columns(df, inputs: list[str], added: list[tuple], start: Callable, rows: int = 256):
    """``df`` with columns that Python computes from others, in one pass and without a shuffle.

    ``added`` lists (name, Spark type, Arrow type).  ``start()`` runs once per
    task that has rows and returns a function that takes one list per input column, for at
    most ``rows`` rows, and returns one list per added column.  A column of
    ``df`` that has the name of an added one is replaced.
    """
    import pyarrow as pa
    from pyspark.sql import types as T

    names = [name for name, _, _ in added]
    kept = [c for c in df.columns if c not in names]
    wanted = kept + [c for c in dict.fromkeys(inputs) if c not in kept]
    schema = T.StructType([df.schema[c] for c in kept])
    for name, kind, _ in added:
        schema = schema.add(name, T.StructType.fromDDL(f"x {kind}")[0].dataType)

    def run(batches):
        compute = None
        for whole in batches:
            compute = compute or start()
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                new = compute(*(batch.column(wanted.index(c)).to_pylist() for c in inputs))
                columns = [batch.column(i) for i in range(len(kept))]
                columns += [pa.array(values, kind) for values, (_, _, kind) in zip(new, added)]
                yield pa.RecordBatch.from_arrays(columns, names=kept + names)

    return df.select(*(df[c] for c in wanted)).mapInArrow(run, schema)
