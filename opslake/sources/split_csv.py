"""Read a large CSV file in parallel, even when quoted values contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field. Under RFC 4180, quotes
always come in pairs, so a position is inside quotes if and only if an odd number precede it. Tasks
therefore stage their lines as chunks with a quote count. A running total of the counts gives each
chunk's initial quote state, and only fragments of records that span chunks are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    left,
    length,
    lit,
    lower,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from opslake.functions.numbers import null_to_zero
from opslake.functions.text import concat_text
from opslake.operators.nested import with_column_evaluated_once
from opslake.operators.ordered import with_preceding
from opslake.session import register_pickle_by_value
from opslake.sources.workspace import stage

register_pickle_by_value(__name__)

CHUNK_BYTES = 1024 * 1024
_CHUNK_KEY = ["file", "split", "line"]
_CHUNK_SCHEMA = "file string, split bigint, line bigint, quotes int, text binary"
_RECORD_PATTERN = r'(?=[\s\S])(?:[^"\n]++|"[^"]*+"?+)*+\n?'
_FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^",]*+),'


def _group_lines_into_chunks(lines_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Group consecutive lines into chunks keyed by `file`, `split` and first `line` in the split."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, line_offset = None, 0
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends for name in ("file", "split")
            ]
            boundaries = np.union1d(0, np.concatenate(run_ends))
            for start, stop in zip(boundaries, boundaries[1:]):
                split_key = batch["file"][start].as_py(), batch["split"][start].as_py()
                current_split, line_offset = split_key, (
                    line_offset if split_key == current_split else 0
                )
                lines = batch["text"][start:stop]
                chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy()) // chunk_bytes
                chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
                chunks = pc.binary_join(
                    pa.ListArray.from_arrays([*chunk_starts, len(lines)], lines), b""
                )
                columns = [pa.repeat(value, len(chunk_starts)) for value in split_key]
                columns += [
                    line_offset + chunk_starts,
                    pc.count_substring(chunks, '"'),
                    chunks,
                ]
                yield pa.record_batch(columns, [*_CHUNK_KEY, "quotes", "text"])
                line_offset += len(lines)

    with_position_df = lines_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        concat_text(col("value"), "\n").cast("binary").alias("text"),
    )
    return with_position_df.mapInArrow(concat_lines, _CHUNK_SCHEMA)


def _split_at_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Split chunks into fragments at unquoted line breaks.

    `opens` and `closes` flag whether a fragment starts and ends a record, respectively.
    """
    text = col("text").cast("string")
    requoted_text = when(col("starts_inside"), concat_text('"', text)).otherwise(text)
    split_df = with_column_evaluated_once(
        chunks_df, "pieces", regexp_extract_all(requoted_text, lit(_RECORD_PATTERN), 0)
    )
    with_count_df = with_column_evaluated_once(split_df, "count", size("pieces"))
    starts_record = (col("at") > 0) | ~col("starts_inside")
    return with_count_df.select("*", posexplode("pieces").alias("at", "piece")).select(
        "file",
        struct("split", "line", "at").alias("place"),
        when(starts_record, col("piece"))
        .otherwise(expr("substr(piece, 2)"))
        .alias("text"),
        starts_record.alias("opens"),
        ((col("at") < col("count") - 1) | ~col("ends_inside")).alias("closes"),
    )


def _assemble_records(lines_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assemble lines into CSV records with their `file`, start position (`place`) and `text`."""
    chunks_df = stage(_group_lines_into_chunks(lines_df, chunk_bytes))
    quote_totals_df = with_preceding(
        chunks_df.drop("text"),
        "before",
        F.sum,
        col("quotes"),
        keys=["file"],
        order=_CHUNK_KEY[1:],
    )
    starts_in_quotes_df = stage(
        quote_totals_df.filter(col("before") % 2 == 1).select(
            *_CHUNK_KEY, lit(1).alias("odd")
        )
    )
    quote_parity = null_to_zero("odd")
    chunks_df = chunks_df.join(starts_in_quotes_df, _CHUNK_KEY, "left").withColumns(
        {
            "starts_inside": quote_parity == 1,
            "ends_inside": (quote_parity + col("quotes")) % 2 == 1,
        }
    )
    is_complete = col("opens") & col("closes")
    fragments_df = _split_at_record_boundaries(
        chunks_df.filter(col("starts_inside") | col("ends_inside"))
    ).filter(~is_complete)
    record_start = when(col("opens"), col("place"))
    with_start_df = with_preceding(
        stage(fragments_df),
        "start",
        F.max,
        record_start,
        keys=["file"],
        order=["place"],
    )
    reassembled_df = with_start_df.groupBy("file", coalesce(record_start, "start")).agg(
        array_join(sort_array(collect_list(struct("place", "text")))["text"], "")
    )
    return (
        _split_at_record_boundaries(chunks_df)
        .filter(is_complete)
        .select("file", "place", "text")
        .union(reassembled_df)
    )


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def parse_lines(
    lines_df: DataFrame, column_names: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse CSV lines from `spark.read.text`, split on line feeds only, into string columns.

    Each file must start with a header matching `column_names`. An empty field is null, `""` is an
    empty string, and blank lines are skipped. A mismatched header, stray quote or incorrect field
    count fails the job to prevent silent data corruption.
    """
    trimmed_text = expr(r"trim(TRAILING '\r\n' FROM text)")
    records_df = with_column_evaluated_once(
        _assemble_records(lines_df, chunk_bytes), "text", trimmed_text
    ).filter(col("text") != "")
    fields = regexp_extract_all(concat_text(col("text"), ","), lit(_FIELD_PATTERN), 1)
    values = array(*(_parse_field(get("fields", i)) for i in range(len(column_names))))
    is_header = expr("place.split = 0 AND place.line = 0 AND place.at = 0")
    header = lower(replace("text", lit('"')))
    is_valid = (
        (size("fields") == len(column_names))
        & (array_join("fields", ",") == col("text"))
        & (~is_header | (header == ",".join(column_names).lower()))
    )
    error_message = concat_text(
        "bad CSV record in ", col("file"), ": ", left("text", lit(200))
    )
    is_data_row = when(is_valid, ~is_header).otherwise(raise_error(error_message))
    validated_df = with_column_evaluated_once(records_df, "fields", fields).filter(
        is_data_row
    )
    return validated_df.select(
        *(values[i].alias(name) for i, name in enumerate(column_names))
    )
