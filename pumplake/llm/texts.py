"""Apply Python functions to text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pumplake.functions.columns import named

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as the text operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows of the given sizes into consecutive slices that exceed ``limit`` by at most their first row."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_text_batches(
    make_batch_fn: Callable[[], Callable],
    return_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Compute a column of type ``return_type`` by applying a Python function to batches of texts.

    ``make_batch_fn`` is called once per task and returns the function to apply. That function takes an Arrow array of
    texts plus one array for each of ``extra_cols``, and returns an array or a list with one value per text.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def text_batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch.field(0))):
                texts, *extra_arrays = batch[row_slice].flatten()
                yield pa.array(
                    batch_fn(texts.cast(pa.string()), *extra_arrays), arrow_type
                )

    return text_batch_udf(F.struct(sanitize_text(text), *extra_cols))


def map_each_text(
    row_fn: Callable, return_type: str, text: Column | str, *extra_cols: Column
) -> Column:
    """Like ``map_text_batches``, but call ``row_fn`` per row with the text's UTF-8 bytes and ``extra_cols`` values."""

    def apply_per_row(texts: pa.Array, *extra_arrays: pa.Array) -> list:
        return list(
            map(
                row_fn,
                to_utf8_bytes(texts),
                *[values.to_pylist() for values in extra_arrays]
            )
        )

    return map_text_batches(lambda: apply_per_row, return_type, text, *extra_cols)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that a later filter on a field cannot make Spark evaluate it twice.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct_col)))
