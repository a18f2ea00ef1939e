"""CSV body splitting, checked on hand-written files with the awkward cases."""

import pyarrow as pa

from tidelake.functions import csv_text
from tidelake.functions.csv_text import split_records


def test_plain_lines_and_final_newline():
    assert split_records("a,b\n1,2\n") == [["a", "b"], ["1", "2"]]
    assert split_records("a,b\n1,2") == [["a", "b"], ["1", "2"]]


def test_crlf_bom_and_quotes():
    text = "﻿S,Notes\r\nX,\"one, two\"\r\nY,\"say \"\"hi\"\"\"\r\n"
    assert split_records(text) == [["S", "Notes"], ["X", "one, two"], ["Y", 'say "hi"']]


def test_newline_inside_quotes():
    assert split_records('a,b\n1,"x\ny"\n') == [["a", "b"], ["1", "x\ny"]]


def test_cells_kept_exactly():
    assert split_records("a,b\n  pad ,NULL\n,\n") == [["a", "b"], ["  pad ", "NULL"], ["", ""]]


def test_empty_and_header_only():
    assert split_records("") == []
    assert split_records(None) is None
    assert split_records("a,b\n") == [["a", "b"]]


def test_blank_line_is_one_empty_cell():
    assert split_records("a\n\nb\n") == [["a"], [""], ["b"]]


def test_long_batches_are_split_in_slices(monkeypatch):
    monkeypatch.setattr(csv_text, "SLICE_BYTES", 10)
    batch = pa.record_batch({"body": ["a,b\n1,2\n", "c", None, "d\n" * 20, "", "e"]})
    assert [part.num_rows for part in csv_text._slices(batch, 0)] == [3, 1, 2]
    assert pa.Table.from_batches(csv_text._slices(batch, 0)).to_pydict() == batch.to_pydict()
