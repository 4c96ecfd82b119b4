"""Tests for splittable CSV scans against Python's csv reader. All file contents are synthetic."""

import csv
import gzip
import io
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructField, StructType
from panelcast.session import session_settings
from panelcast.sources.csv_scan import scan_csv
from panelcast.sources.schemas import TEXT, SchemaError
from tests.rough_tables import EDGE_CASE_TEXTS
from tests.rows import line, plan_of

THREE_STRING_SCHEMA = StructType([StructField(name, TEXT) for name in "abc"])
# Values that look like records or field boundaries when an input split starts inside them.
ADVERSARIAL_TEXTS = [
    'x\n"a","b","c"\ny',
    "\n\n\n",
    '",\n,"',
    "1,2,3\n" * 60,
    "乗\n",
    "￿,",
]


def use_small_splits(spark, n_bytes):
    """Return a context manager that configures small input splits, several per task."""
    split_conf = {
        "maxPartitionBytes": n_bytes,
        "openCostInBytes": 0,
        "maxPartitionNum": 6,
    }
    return session_settings(
        spark, {f"spark.sql.files.{name}": n for name, n in split_conf.items()}
    )


def to_csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def parse_reference_records(text):
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return Counter(tuple(cell or None for cell in record) for record in records)


def collect_scanned_records(scan, source):
    return Counter(
        tuple(row.cells) for row in scan.parsed(source, THREE_STRING_SCHEMA).collect()
    )


def test_records_are_independent_of_split_boundaries(spark, tmp_path):
    rng = Random(4)
    cells = [*EDGE_CASE_TEXTS, *ADVERSARIAL_TEXTS, *["plain"] * 20]
    rows = [
        ["a", "b\nof two lines", "c"],
        *(rng.choices(cells, k=3) for _ in range(400)),
    ]
    texts = {
        "minimal": to_csv_text(rows, lineterminator="\n"),
        "all quoted": to_csv_text(rows, quoting=csv.QUOTE_ALL, lineterminator="\r\n"),
        "bare returns": to_csv_text(rows, lineterminator="\r"),
        "blank lines": "\n" * 300 + to_csv_text(rows, lineterminator="\r\n\r\n")[:-4],
        "inch marks": "a,b,c\n" + '1,5" gauze,x\n2,"two\nlines",3" tape\n' * 51,
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("gb18030"))
    with use_small_splits(spark, 97):
        scan = scan_csv(spark, {name: tmp_path / name for name in texts}, "GB18030")
    for name, text in texts.items():
        assert collect_scanned_records(scan, name) == parse_reference_records(
            text
        ), name
    assert scan.headers == {
        **dict.fromkeys(texts, rows[0]),
        "inch marks": ["a", "b", "c"],
    }


@pytest.mark.parametrize(
    "written, read", [("utf-8-sig", "UTF-8"), ("utf-16", "UTF-16")]
)
def test_handles_byte_order_marks_and_wide_encodings(spark, tmp_path, written, read):
    text = 'a,b,c\n上,"two\nlines",𠮷\n'
    (tmp_path / "wide.csv").write_bytes(text.encode(written))
    (tmp_path / "empty.csv").touch()
    scan = scan_csv(spark, {"all": tmp_path}, read)
    assert scan.headers == {"all": ["a", "b", "c"]}
    assert collect_scanned_records(scan, "all") == parse_reference_records(text)


def test_single_line_records_skip_shuffle_when_multiline_records_exceed_broadcast_threshold(
    spark, tmp_path
):
    rows = [
        [str(n), "in\nthree\nlines" if n % 4 == 0 else "whole", "x"]
        for n in range(20_000)
    ]
    text = to_csv_text([list("abc"), *rows, ["0", "like\n1,2,3\na record", "y"]])
    (tmp_path / "feed.csv").write_text(text, newline="")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        scan = scan_csv(spark, {"all": tmp_path})
        single_line_plan, _, remaining_plan = plan_of(scan.records).partition(
            "FileScan"
        )
        assert (
            "NOT is_suspect" in remaining_plan.splitlines()[0]
            and "hashpartitioning(line" in remaining_plan
        )
        assert "Exchange" not in single_line_plan
        assert collect_scanned_records(scan, "all") == parse_reference_records(text)


def test_line_separator_is_inferred_from_first_non_empty_file(spark, tmp_path):
    rows = [list("abc"), ["x\r\ny", "2", "3"], ["4", "5", "six\rlines\n"]]
    cr_text, crlf_text, lf_text = (
        to_csv_text(rows, lineterminator=sep) for sep in ("\r", "\r\n", "\n")
    )
    (tmp_path / "0 empty.csv").touch()
    (tmp_path / "1 上%.csv.gz").write_bytes(gzip.compress(cr_text.encode()))
    (tmp_path / "2.csv").write_text(crlf_text, newline="")
    actual = collect_scanned_records(scan_csv(spark, {"all": tmp_path}), "all")
    assert actual == parse_reference_records(cr_text) + parse_reference_records(
        crlf_text
    )

    (tmp_path / "3.csv").write_text(lf_text, newline="")
    with pytest.raises(SchemaError, match="3.csv: lines do not end like the others"):
        scan_csv(spark, {"all": tmp_path})


def test_unclosed_quote_raises_when_max_record_lines_is_exceeded(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b,c\n1,"opens,2\n' + "3,4,5\n" * 50)
    with pytest.raises(SchemaError, match="open.csv: a quote stays open for 51 lines"):
        scan_csv(spark, {"all": tmp_path}, max_record_lines=50)


def test_rejects_mismatched_headers_within_a_source(spark, tmp_path):
    for name, header in {"1.csv": "a,b", "2.csv": '"A","B"', "3.csv": "b,a"}.items():
        (tmp_path / name).write_text(header)
    with pytest.raises(SchemaError, match="3.csv"):
        scan_csv(spark, {"all": tmp_path})


def test_parsing_a_source_prunes_staged_files_of_other_sources(spark, tmp_path):
    for name in ("ours", "theirs"):
        (tmp_path / name).write_text(
            to_csv_text([list("abc"), [name, "2", "3"]]), newline=""
        )
    scan = scan_csv(spark, {name: tmp_path / name for name in ("ours", "theirs")})
    staged_files = [
        Path.from_uri(uri) for uri in scan.records.inputFiles() if "csv-lines" in uri
    ]
    other_source_files = [
        file
        for file in staged_files
        if "theirs" in str(pq.read_table(file)["source_folder"])
    ]
    assert other_source_files
    for file in other_source_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"x" * file.stat().st_size)
    assert collect_scanned_records(scan, "ours") == {("ours", "2", "3"): 1}
