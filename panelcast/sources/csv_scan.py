"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark's built-in reader assigns such a file to a single task, because a task that starts mid-file
cannot tell whether it is inside quotes. This reader loads plain lines and treats each as a state
transition: `from_outside` and `from_inside` say whether the line ends inside quotes for each
starting state. Transitions compose, so a prefix scan, first within each file split and then across
splits, gives the quote state of every line. The scan only needs the IDs of lines with quotes, and
only multiline records are reassembled. All of this runs in the JVM.

A large file has too many multiline records to broadcast, but nearly all of their lines (fragments)
have an odd number of quotes or too few commas. Only these suspect lines are shuffle-joined with
the full fragment list. Other lines are joined with the few fragments that look like full records.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    explode,
    first,
    from_csv,
    last,
    lead,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelcast.session import session_settings
from panelcast.sources.files import read_first_bytes
from panelcast.sources.schemas import SchemaError
from panelcast.sources.scratch import materialize, new_scratch_path
from panelcast.sources.tables import CSV_QUOTING

# Allow any charset that Java supports, and replace malformed bytes instead of failing.
LEGACY_CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
LINEAGE_COLUMNS = ["source_folder", "source_file", "written_at"]
MAX_RECORD_LINES = 100_000
MAX_HEADER_LENGTH = 1 << 18

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# Matches complete fields followed by an unclosed quoted field. A quote only opens at the start of
# a field, so an inch mark in an unquoted field does not consume the rest of the file.
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A\n?+(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
_SOURCE_COLUMNS = [*LINEAGE_COLUMNS, "source_key"]
_SPLIT_KEY = ["file_path", "split"]
_TRANSITION_COLUMNS = ["from_outside", "from_inside"]


class CsvScan(NamedTuple):
    """The `text` and `LINEAGE_COLUMNS` of every record, and the header columns of each source."""

    records: DataFrame
    headers: dict[str, list[str]]

    def parsed(self, source: str, schema: StructType, **options: str) -> DataFrame:
        """Parse a source's records into a `cells` struct of `schema`, keeping `LINEAGE_COLUMNS`."""
        cells = from_csv("text", schema.toDDL(), {**CSV_QUOTING, **options}).alias(
            "cells"
        )
        partition_records = self.records.where(col("source_key") == _source_key(source))
        return partition_records.where(col("source_folder") == source).select(
            *LINEAGE_COLUMNS, cells
        )


def _source_key(source: str) -> Column:
    """Hash a source name into a partition key, as the name may be too long for a folder name."""
    return xxhash64(lit(source)).alias("source_key")


def scan_csv(
    spark: SparkSession,
    sources: Mapping[str, str],
    encoding: str = "UTF-8",
    max_record_lines: int = MAX_RECORD_LINES,
) -> CsvScan:
    """Split the given files or folders into CSV records. Lines may end with LF, CRLF or CR.

    Blank lines are skipped, and the first record of each file is its header. Raises `SchemaError`
    if the files of one source have different headers or mix LF and CR line endings, or if a quoted
    field stays open for more than `max_record_lines` lines.
    """
    lines = _materialize_lines(spark, sources, encoding)
    fragments = materialize(
        _map_lines_to_records(materialize(_compute_quote_states(lines), "csv-quotes")),
        "csv-pieces",
    )
    line_counts = fragments.groupBy("file_path", "record").count()
    if (
        oversized_record := line_counts.where(col("count") > max_record_lines).first()
    ) is not None:
        raise SchemaError(
            f"{oversized_record.file_path}: a quote stays open for {oversized_record['count']} lines"
        )

    suspect_lines = lines.where("is_suspect")
    other_lines = lines.where(~col("is_suspect"))
    fragments = fragments.drop("file_path")
    unflagged_fragments = materialize(
        fragments.join(suspect_lines, "line", "left_anti"), "csv-disguised"
    )

    def join_fragments(how: str) -> DataFrame:
        return other_lines.join(unflagged_fragments, "line", how).union(
            suspect_lines.join(fragments, "line", how)
        )

    sorted_lines = array_sort(collect_list(struct("split", "line", "text")))
    reassembled_records = materialize(
        join_fragments("inner")
        .groupBy(*_SOURCE_COLUMNS, "record", "is_header", "line_end")
        .agg(
            call_function("array_join", sorted_lines["text"], col("line_end")).alias(
                "text"
            )
        ),
        "csv-mended",
    )
    single_line_records = join_fragments("left_anti").where("is_filled")
    records = _strip_crlf_remnants(single_line_records).union(
        _strip_crlf_remnants(reassembled_records.where(~col("is_header")))
    )
    return CsvScan(
        records,
        _parse_headers(_strip_crlf_remnants(reassembled_records.where("is_header"))),
    )


def _materialize_lines(
    spark: SparkSession, sources: Mapping[str, str], encoding: str
) -> DataFrame:
    """Materialize every line with its state transition. `line` IDs are consecutive within a split.

    Spark may split files differently on each read, so they are read only once.
    """
    text = col("text")
    scratch_path = new_scratch_path(spark, "csv-lines")
    has_quotes = text.contains('"')
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    has_too_few_commas = (
        call_function("substring_index", text, lit(","), col("n_commas")) == text
    )
    derived_columns = {
        "line": monotonically_increasing_id(),
        "is_filled": ~text.isin("", "\r", "\n"),
        "from_outside": has_quotes & text.rlike(_ENDS_IN_QUOTES_PATTERN),
        "from_inside": ~has_quotes
        | concat(lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN),
        "is_suspect": has_too_few_commas | (has_quotes & (n_quotes % 2 == 1)),
    }
    with session_settings(spark, LEGACY_CHARSET_SETTINGS):
        source_dfs = (
            _read_lines(spark, name, str(path), encoding)
            for name, path in sources.items()
        )
        lines = (
            reduce(DataFrame.union, source_dfs)
            .withColumns(derived_columns)
            .drop("n_commas")
        )
        lines.write.partitionBy("source_key", "is_suspect").parquet(
            scratch_path, compression="zstd"
        )
    return spark.read.schema(lines.schema).parquet(scratch_path)


def _read_lines(
    spark: SparkSession, source: str, path: str, encoding: str
) -> DataFrame:
    line_end, n_commas = _detect_dialect(spark, path, encoding)
    # In UTF-16, the line feed byte may be half of another character, so files cannot be split.
    is_splittable = "\n".encode(encoding) == b"\n"
    decoded = decode(col("value").cast("binary"), encoding)
    return spark.read.text(path, wholetext=not is_splittable, lineSep=line_end).select(
        lit(source).alias("source_folder"),
        _source_key(source),
        col("_metadata.file_name").alias("source_file"),
        col("_metadata.file_modification_time").alias("written_at"),
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        lit(line_end).alias("line_end"),
        lit(n_commas).alias("n_commas"),
        (decoded if is_splittable else explode(split(decoded, line_end))).alias("text"),
    )


def _detect_dialect(spark: SparkSession, path: str, encoding: str) -> tuple[str, int]:
    """Return the line terminator and delimiter count from the first file that has a header."""
    files = sorted(spark.read.text(path).inputFiles())
    samples = (
        read_first_bytes(spark, uri, MAX_HEADER_LENGTH).decode(encoding, "ignore")
        for uri in files
    )
    sample = next(filter(None, (sample.lstrip("\ufeff\r\n") for sample in samples)), "")
    unquoted = re.sub(rf'(?<![^,])"{_QUOTED_TEXT_PATTERN}"', "", sample)
    header, terminator = re.match(r"([^\r\n]*)(\r*\n?)", unquoted).groups()
    return terminator[-1:] or "\n", header.count(",")


def _select_marker_lines(lines: DataFrame) -> DataFrame:
    """Select state-changing lines, plus the first, first non-blank and last line of each split."""
    line = col("line")
    boundary_ids = F.min(line), F.min(when(col("is_filled"), line)), F.max(line)
    boundary_lines = (
        lines.groupBy(_SPLIT_KEY)
        .agg(array(*boundary_ids).alias("ends"))
        .select(*_SPLIT_KEY, posexplode("ends").alias("end", "line"))
        .where(line.isNotNull())
        .select(*_SPLIT_KEY, line, col("end") == 1, lit(False), lit(True))
    )
    state_changing_lines = lines.where(col("from_outside") | ~col("from_inside"))
    return (
        state_changing_lines.select(
            *_SPLIT_KEY, line, "is_filled", *_TRANSITION_COLUMNS
        )
        .union(boundary_lines)
        .repartition(*_SPLIT_KEY)
        .groupBy(*_SPLIT_KEY, line)
        .agg(
            F.max("is_filled").alias("is_filled"),
            F.max("from_outside").alias("from_outside"),
            F.min("from_inside").alias("from_inside"),
        )
    )


def _add_prefix_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state before each transition, for both possible initial states.

    `if_outside` assumes the window starts outside quotes, and `if_inside` that it starts inside.
    A transition preserves the state, flips it, or resets it to a constant. The current state is
    therefore the last reset value (or the initial state), toggled once for each flip since.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside, from_inside, is_flipped = map(
        col, [*_TRANSITION_COLUMNS, "is_flipped"]
    )
    n_flips = count_if(from_outside & ~from_inside).over(preceding_rows)
    reset_state = when(from_outside == from_inside, from_outside != is_flipped)
    last_reset_state = last(reset_state, ignorenulls=True).over(preceding_rows)
    return transitions.withColumn("is_flipped", n_flips % 2 == 1).withColumns(
        {
            "if_outside": coalesce(last_reset_state, lit(False)) != is_flipped,
            "if_inside": coalesce(last_reset_state, lit(True)) != is_flipped,
        }
    )


def _next_quote_state(state: Column) -> Column:
    return when(state, col("from_inside")).otherwise(col("from_outside"))


def _compute_quote_states(lines: DataFrame) -> DataFrame:
    """Add `starts_inside` and `ends_inside` quote states to the `_select_marker_lines` rows."""
    marker_lines = _add_prefix_states(
        _select_marker_lines(lines), Window.partitionBy(_SPLIT_KEY).orderBy("line")
    )
    split_transitions = marker_lines.groupBy(_SPLIT_KEY).agg(
        max_by(_next_quote_state(col("if_outside")), "line").alias("from_outside"),
        max_by(_next_quote_state(col("if_inside")), "line").alias("from_inside"),
    )
    split_start_states = _add_prefix_states(
        split_transitions, Window.partitionBy("file_path").orderBy("split")
    )
    state = when(col("entered_inside"), col("if_inside")).otherwise(col("if_outside"))
    return (
        marker_lines.join(
            split_start_states.select(
                *_SPLIT_KEY, col("if_outside").alias("entered_inside")
            ),
            _SPLIT_KEY,
        )
        .withColumns({"starts_inside": state, "ends_inside": _next_quote_state(state)})
        .select(*_SPLIT_KEY, "line", "is_filled", "starts_inside", "ends_inside")
    )


def _map_lines_to_records(states: DataFrame) -> DataFrame:
    """Map each `line` of a header or multiline record to `record`, the ID of its first line."""
    line, starts_inside, ends_inside = map(
        col, ["line", "starts_inside", "ends_inside"]
    )
    record_start = when(col("is_filled") & ~starts_inside, line)
    file_window = Window.partitionBy("file_path").orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_context = states.groupBy(_SPLIT_KEY).agg(
        last(F.max(record_start), ignorenulls=True)
        .over(preceding_splits)
        .alias("open_record"),
        first(F.min(record_start), ignorenulls=True).over(file_window).alias("header"),
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("line")
    last_line = coalesce(when(ends_inside, lead(line).over(split_window) - 1), line)
    return (
        states.join(split_context, _SPLIT_KEY)
        .withColumn(
            "record", coalesce(F.max(record_start).over(split_window), "open_record")
        )
        .withColumns(
            {"is_header": col("record") == col("header"), "last_line": last_line}
        )
        .where(starts_inside | ends_inside | (line == col("header")))
        .withColumn("line", explode(sequence(line, "last_line")))
        .select("file_path", "line", "record", "is_header")
    )


def _strip_crlf_remnants(records: DataFrame) -> DataFrame:
    """Strip the trailing CR or leading LF left by splitting CRLF text on a single character."""
    text = col("text")
    stripped_text = (
        when(text.endswith("\r"), F.left(text, length(text) - 1))
        .when(text.startswith("\n"), substr(text, lit(2)))
        .otherwise(text)
    )
    return records.select(*_SOURCE_COLUMNS, stripped_text.alias("text"))


def _parse_headers(records: DataFrame) -> dict[str, list[str]]:
    headers = {}
    # A file with mismatched line endings is read as one long line, so truncate before collecting.
    truncated_text = F.left("text", lit(MAX_HEADER_LENGTH + 1))
    distinct_headers = records.groupBy("source_folder", truncated_text).agg(
        F.min("source_file").alias("file")
    )
    for source, text, file in sorted(
        distinct_headers.collect(), key=lambda row: row.file
    ):
        try:
            columns = next(csv.reader([text]))
        except csv.Error as error:
            raise SchemaError(
                f"{file}: lines do not end like the others of {source}"
            ) from error
        if len(text) > MAX_HEADER_LENGTH:
            raise SchemaError(
                f"{file}: CSV header has over {MAX_HEADER_LENGTH} characters"
            )
        if not column_names_match(headers.setdefault(source, columns), columns):
            raise SchemaError(
                f"{file}: CSV header does not conform to the others of {source}"
            )
    return headers


def column_names_match(left: list[str], right: list[str]) -> bool:
    return list(map(str.lower, left)) == list(map(str.lower, right))
