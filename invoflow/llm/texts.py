"""Reading corpus tables, storing intermediate tables, and ragged arrays over Arrow text batches."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from invoflow.session import checkpoint_dir

# Texts are worked on in slices of about so many bytes, so memory does not follow the batch size.
SLICE_BYTES = 8 << 20
# A slice holds at most so many texts, so a text's number in it fits 16 bits.
SLICE_TEXTS = 1 << 16


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, a file or a folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the shared checkpoint folder, visible to every executor."""
    return f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def stored(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither recompute it nor
    depend on the executors that made it."""
    folder = shared_folder(df.sparkSession)
    df.write.option("compression", codec).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def give_back_memory() -> None:
    """Return freed memory to the system: Python processes stay beside the JVM between tasks and after training,
    and what they keep adds up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one slice hold about ``most`` bytes, by default ``SLICE_BYTES``.

    A slice has one text at least and SLICE_TEXTS at most. Null texts become empty ones.
    """
    most = most or SLICE_BYTES
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            taken = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, taken + most, side="right")))
            stop = min(stop, start + SLICE_TEXTS)
            yield batch.slice(start, stop - start)
            start = stop


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Start of every run of the given lengths, followed by the end of the last."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take_runs(values: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Concatenate the numbered ``runs`` of ``values``, where ``starts`` bounds each run."""
    lengths = (starts[1:] - starts[:-1])[runs]
    shift = np.repeat(starts[:-1][runs] - starts_of(lengths)[:-1], lengths)
    return values[shift + np.arange(len(shift))]


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each run bounded by ``starts``; 0 for an empty run."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]
