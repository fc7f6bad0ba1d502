"""Pivot a map column into columns named after the keys found in the data."""

from collections.abc import Collection, Iterable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, map_keys


def iter_key_batches(
    df: DataFrame, map_col: str, batch_size: int, exclude: Collection[str] = ()
) -> Iterator[list[str]]:
    """Yield a map column's sorted distinct keys in batches, or one empty batch if it has none."""
    keys_df = df.select(explode(map_keys(map_col)).alias("key"))
    remaining_df = distinct_df = keys_df.filter(
        ~col("key").isin(list(exclude))
    ).distinct()
    while (
        len(
            keys := [key for (key,) in remaining_df.orderBy("key").take(batch_size + 1)]
        )
        > batch_size
    ):
        yield keys[:batch_size]
        remaining_df = distinct_df.filter(col("key") >= keys[batch_size])
    yield keys


def pivot_map(
    df: DataFrame, map_col: str, keys: Iterable[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Pivot a map into one column per key without a shuffle; also return the key-to-column mapping.

    Columns are named after their keys. Spark resolves names case-insensitively, so a name that
    collides with an existing one, ignoring case, gets a suffix such as `~2`.
    """
    other_cols = [column for column in df.columns if column != map_col]
    used_names = {"", *(name.lower() for name in other_cols)}
    columns = {}
    for key in keys:
        candidates = (key if suffix == 1 else f"{key}~{suffix}" for suffix in count(1))
        columns[key] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(columns[key].lower())
    return (
        df.select(
            *other_cols, *(col(map_col)[key].alias(columns[key]) for key in columns)
        ),
        columns,
    )
