"""Process a table in bounded chunks that can be committed independently."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billwarden.scaling.windows import with_row_number
from billwarden.sources.storage import scratch_table

_ROW_NUMBER_COLUMN = "_number"


def iter_chunks(df: DataFrame, key_col: str, chunk_size: int) -> Iterator[DataFrame]:
    """Yield consecutive ranges of the unique ``key_col``, each with at most ``chunk_size`` rows.

    ``df`` is computed once, before the first chunk. It is stored in key order, so reading a chunk
    skips the other chunks' data. A chunk is only valid until the iteration ends.
    """
    with scratch_table(df) as staged_df:
        row_count = staged_df.count()
        if row_count > chunk_size:
            with scratch_table(
                with_row_number(staged_df, [key_col], _ROW_NUMBER_COLUMN)
            ) as numbered_df:
                for start_row in range(1, row_count + 1, chunk_size):
                    in_chunk = col(_ROW_NUMBER_COLUMN).between(
                        start_row, start_row + chunk_size - 1
                    )
                    yield numbered_df.where(in_chunk).drop(_ROW_NUMBER_COLUMN)
        elif row_count:
            yield staged_df
