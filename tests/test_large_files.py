"""Tests for listing, splitting and streaming files. All malformed files are synthetic."""

import csv
import gzip
import io
import os
import random
import tracemalloc
from collections import Counter, deque
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    concat,
    desc,
    lit,
    raise_error,
    spark_partition_id,
    unix_seconds,
)

from labelgraph.operators.enrichment import Responder
from labelgraph.operators.joins import union_tables
from labelgraph.plans.lists import BuildSettings, create_list_build
from labelgraph.queries import files, merging
from labelgraph.schemas import LONG, STRING, struct
from labelgraph.sources import (
    access,
    compressed,
    delimited,
    listing,
    ranges,
    stored,
    workbooks,
)
from labelgraph.sources.approvals import (
    PMDA_HEADERS,
    list_approval_files,
    read_pmda_files,
)
from labelgraph.sources.files import (
    Layout,
    UnusableFileError,
    file_status_rows,
    named_layout,
    record_rows,
)
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.list_files import read_list_file
from labelgraph.sources.listing import FileTree
from labelgraph.sources.ranges import read_in_ranges
from labelgraph.sources.single_file import write_single_file
from tests.documents import make_label_zip, sheet_row, make_workbook
from tests.support import assert_rows_equal, column, make_df, read_rows, settings

pytestmark = pytest.mark.side_by_side


def make_three_column_layout():
    return Layout(["a", "b", "c"], lambda header: [0, 1, 2])


def write_files(folder, contents):
    for name, content in contents.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)
    return str(folder)


def read_sequentially(text):
    """Parse TSV text in a single sequential pass and return its status and records."""
    try:
        reader = csv.reader(io.StringIO(text, newline=""), delimiter="\t", strict=True)
        records = list(filter(None, reader))[1:]
    except csv.Error as error:
        return (
            "ends_inside_quotes" if "end of data" in str(error) else "bad_quoting"
        ), []
    return "ok", [
        [value or None for value in [*fields, "", ""][:3]] for fields in records
    ]


def make_quoted_rows(numbers):
    return [(n, f'looks\n{n},like,"one"\r\n' if n % 9 else None) for n in numbers]


def make_quoted_csv(numbers):
    buffer = io.StringIO()
    records = [
        ("unwanted", "a.b", "n"),
        *(("x", a or "NA", n) for n, a in make_quoted_rows(numbers)),
    ]
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue().encode()


def compress_content(suffix, content):
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, compressed.CODECS[suffix]) as stream:
        stream.write(content)
    return sink.getvalue().to_pybytes()


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


def make_shared_strings_workbook(rows, trailing_xml=""):
    """Build a workbook that stores all text as shared strings, with the header strings last."""
    texts = list(dict.fromkeys(text for row in reversed(rows) for text in row))
    index_by_text = {text: index for index, text in enumerate(texts)}
    cells = (
        "".join(f'<c t="s"><v>{index_by_text[text]}</v></c>' for text in row)
        for row in rows
    )
    shared_strings = "".join(f"<si><t>{text}</t></si>" for text in texts)
    return make_workbook(
        "".join(f"<row>{row}</row>" for row in cells) + trailing_xml, shared_strings
    )


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the temporary directory at a ViewFS URI that only Spark can open."""
    mount_table = f"store{random.getrandbits(32)}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./files"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/files"


@pytest.mark.parametrize("range_bytes", [1, 7, 64])
def test_range_read_matches_sequential_read_for_any_range_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    fields = [
        "",
        "é",
        '5" x',
        '""',
        '"a\nb\tc\n"',
        '"\n\n"',
        '"""\r\n"""',
        '"x\n""y""\tz"',
        "\\",
    ]
    texts = ["", "\n\n", "h"]
    for n in range(60):
        records = (
            "\t".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(n % 9)
        )
        texts.append("h\n" + rng.choice(["\n", "\r\n", "\n\n"]).join(records))
        texts.append("h\n" + "".join(rng.choices(['"', "\n", "\t", "a"], k=n % 15)))
    folder = write_files(
        tmp_path, {str(n): text.encode() for n, text in enumerate(texts)}
    )
    parsed_df = read_in_ranges(
        FileTree(spark, folder).listing, make_three_column_layout(), "\t", range_bytes
    )
    expected = {str(n): read_sequentially(text) for n, text in enumerate(texts)}
    assert len({status for status, _ in expected.values()}) == 3
    assert_rows_equal(
        parsed_df.select("file_name", "status", "row_no", "a", "b", "c"),
        [(name, status, *[None] * 4) for name, (status, _) in expected.items()]
        + [
            (name, "ok", row_no, *values)
            for name, (_, records) in expected.items()
            for row_no, values in enumerate(records, 1)
        ],
    )


def test_single_quoted_file_is_written_and_read_in_parallel(spark, tmp_path):
    path = tmp_path / "a b" / "list.tsv"
    text_col = concat(lit('looks\nlike\ta "record"\r\n' * 8), "id")
    df = spark.range(20_000, numPartitions=5).withColumn("text", text_col)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_single_file(df, str(path), [desc("id")])
    assert list(path.parent.iterdir()) == [path]
    result_df = read_list_file(spark, str(path))
    assert_rows_equal(result_df, df.selectExpr("20000 - id", "string(id)", "text"))
    partition_sizes = column(result_df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) > 1 and max(partition_sizes) < 2 * 20_000 / len(
        partition_sizes
    )


def test_large_input_file_is_split_and_validated(
    spark, sample_dir, tmp_path, monkeypatch
):
    path = tmp_path / "linked_rows.tsv"
    write_single_file(Inputs(spark, sample_dir)["linked_rows"], str(path), ["row_id"])
    unsplit_df = Inputs(spark, tmp_path)["linked_rows"]
    monkeypatch.setattr(ranges, "LARGEST_UNSPLIT_FILE", 0)
    split_df = Inputs(spark, tmp_path)["linked_rows"]
    assert_rows_equal(split_df, unsplit_df)
    assert count_nonempty_partitions(split_df) > 1
    with path.open("a") as file:
        file.write("too\tfew\n")
    with pytest.raises(Exception, match="has 2 fields"):
        Inputs(spark, tmp_path)["linked_rows"].count()


def test_splits_large_compressed_and_uncompressed_files_in_directory(
    spark, tmp_path, monkeypatch
):
    contents = {
        "small.csv": make_quoted_csv(range(10)),
        "small.csv.gz": gzip.compress(make_quoted_csv(range(10, 20))),
        "large 1%.csv": make_quoted_csv(range(20, 30_000)),
        "large.csv.gz": gzip.compress(make_quoted_csv(range(30_000, 60_000))),
        "_hidden.csv": make_quoted_csv(range(1000)),
    }
    folder = write_files(tmp_path, contents)
    schema = struct(n=LONG, **{"a.b": STRING})
    monkeypatch.setattr(ranges, "LARGEST_UNSPLIT_FILE", 1000)
    df = delimited.read_delimited(spark, folder, schema, null_token="NA")
    assert_rows_equal(df, make_quoted_rows(range(60_000)))
    assert all(
        count_nonempty_partitions(df.filter(f"n >= 20 AND n DIV 30000 = {n}")) > 1
        for n in (0, 1)
    )
    write_files(tmp_path, {"other.csv": b"n,renamed\n" + b"1,x\n" * 1000})
    with pytest.raises(UnusableFileError, match="missing_header: a.b"):
        delimited.read_delimited(spark, folder, schema)


def test_splitting_approval_files_preserves_rows_and_statuses(
    spark, large_dir, tmp_path, monkeypatch
):
    pmda_files = [
        row for row in read_rows(large_dir, "approval_files") if row["source"] == "PMDA"
    ]
    contents = {f"{row['file_id']}.csv": row["content"] for row in pmda_files}
    header = ",".join(PMDA_HEADERS.values())
    contents["all.csv"] = (header + '\nsalt,"one\ntwo,three"' * 50_000).encode()
    contents["cut.csv"] = contents["all.csv"][:-1]
    files_df = list_approval_files(spark, write_files(tmp_path, contents), "PMDA")
    combined_df = union_tables([Inputs(spark, large_dir)["approval_files"], files_df])
    unsplit_df = read_pmda_files(combined_df)
    file_sizes = sorted(map(len, contents.values()))
    monkeypatch.setattr(
        ranges, "LARGEST_UNSPLIT_FILE", file_sizes[len(file_sizes) // 4]
    )
    split_df = read_pmda_files(combined_df)
    assert (
        split_df.columns == unsplit_df.columns
        and len(set(column(unsplit_df, "status"))) > 2
    )
    assert_rows_equal(split_df, unsplit_df)
    parsed_df = ranges.read_by_size(files_df, named_layout(PMDA_HEADERS), ",")
    assert (
        count_nonempty_partitions(
            record_rows(parsed_df).filter("file_name = 'all.csv'")
        )
        > 1
    )


@pytest.mark.parametrize("suffix", compressed.CODECS)
def test_compressed_list_is_decompressed_once_and_read_in_parallel(
    spark, tmp_path, suffix
):
    raw_bytes = make_quoted_csv(range(30_000))
    compressed_bytes = b""
    for chunk in (raw_bytes[:500_001], raw_bytes[500_001:]):
        with pa.output_stream(tmp_path / f"half{suffix}") as stream:
            stream.write(chunk)
        compressed_bytes += (tmp_path / f"half{suffix}").read_bytes()
    folder = write_files(
        tmp_path,
        {f"list.csv{suffix}": compressed_bytes, f"cut{suffix}": compressed_bytes[:-20]},
    )
    result_df = files.read_list(spark, f"{folder}/list.csv{suffix}")
    assert_rows_equal(
        result_df,
        [(n + 1, "x", a or "NA", str(n)) for n, a in make_quoted_rows(range(30_000))],
    )
    assert count_nonempty_partitions(result_df) > 1
    with pytest.raises(UnusableFileError, match="bad_compression"):
        files.read_list(spark, f"{folder}/cut{suffix}")


def test_splitting_compressed_approval_files_preserves_rows_and_statuses(
    spark, tmp_path, monkeypatch
):
    records = [(n, f"salt {n}", f"one\n{n},two") for n in range(1, 20_001)]
    lines = [
        ",".join(PMDA_HEADERS.values()),
        *(f'{name},"{text}"' for _, name, text in records),
    ]
    raw_bytes = "\n".join(lines).encode()
    valid_files = {
        f"a.csv{suffix}": compress_content(suffix, raw_bytes)
        for suffix in compressed.CODECS
    }
    truncated_files = {
        f"cut-{name}": content[:-20] for name, content in valid_files.items()
    }
    truncated_files["cut-and-garbled.csv.gz"] = gzip.compress(b"\xff" + raw_bytes * 3)[
        :-20
    ]
    valid_files["inflated-on-the-way.csv.gz"] = raw_bytes
    contents = (
        valid_files | truncated_files | {"open.csv.gz": gzip.compress(raw_bytes[:-1])}
    )
    statuses = dict.fromkeys(valid_files, "ok") | dict.fromkeys(
        truncated_files, "bad_compression"
    )
    statuses["open.csv.gz"] = "bad_quoting"
    expected = [(name, status, None, None, None) for name, status in statuses.items()]
    expected += [(name, "ok", *record) for name in valid_files for record in records]
    files_df = list_approval_files(spark, write_files(tmp_path, contents), "PMDA")
    for split_threshold in (ranges.LARGEST_UNSPLIT_FILE, 0):
        monkeypatch.setattr(ranges, "LARGEST_UNSPLIT_FILE", split_threshold)
        assert_rows_equal(read_pmda_files(files_df).drop("file_id", "source"), expected)
    gzip_file_df = files_df.filter("file_name = 'a.csv.gz'")
    assert (
        count_nonempty_partitions(
            record_rows(ranges.read_by_size(gzip_file_df, named_layout(PMDA_HEADERS)))
        )
        > 1
    )


def test_imports_compressed_older_lists_from_any_filesystem(
    spark, tmp_path, mounted, out
):
    raw_bytes = b'drug ID\tdisease IDs\tdisease treated\nD:1\tM:2\t"a\nb"\n'
    contents = {
        "a.tsv": raw_bytes,
        "b.TSV.GZ": gzip.compress(raw_bytes),
        "c.csv.zst": compress_content(".zst", raw_bytes.replace(b"\t", b",")),
        "cut.tsv.bz2": compress_content(".bz2", raw_bytes)[:-20],
        "notes.gz": gzip.compress(raw_bytes),
    }
    for folder in (write_files(tmp_path / "in", contents), f"{mounted}/in"):
        df = merging.import_older_lists(
            spark, folder, out, {("FDA", "indication"): folder}
        )
        assert_rows_equal(
            df.select("pair_key", "disease_name"), [("D:1|M:2", "a\nb")] * 3
        )
        assert_rows_equal(
            Outputs(spark, out).read("rejected_lists").select("file_name", "reason"),
            [("cut.tsv.bz2", "bad_compression"), ("notes.gz", "ignored")],
        )


def test_write_single_file_quotes_minimally_and_overwrites_only_on_success(
    spark, tmp_path
):
    path = tmp_path / "list.csv"
    df = make_df(
        spark,
        "n int, `a.b` string",
        (2, ' \\ "x" '),
        (1, None),
        (3, "c\rd"),
        (4, "e\tf"),
    )
    write_single_file(df, str(path), ["n"], ["a.b"], sep=",")
    expected = b'a.b\n""\n" \\ ""x"" "\n"c\rd"\ne\tf\n'
    assert path.read_bytes() == expected
    with pytest.raises(Exception, match="made-up failure"):
        write_single_file(
            df.withColumn("x", raise_error("made-up failure")), str(path), ["n"]
        )
    assert path.read_bytes() == expected
    write_single_file(df.limit(0), str(path), ["n"])
    assert path.read_bytes() == b"n\ta.b\n" and list(tmp_path.iterdir()) == [path]
    with pytest.raises(IsADirectoryError):
        write_single_file(df, str(tmp_path), ["n"])


def test_reads_and_writes_spark_only_filesystem(spark, tmp_path, mounted):
    write_files(tmp_path, {"in/a.zip": make_label_zip()})
    write_single_file(spark.range(3, numPartitions=3), f"{mounted}/in/list.tsv", ["id"])
    assert Path(tmp_path, "in/list.tsv").read_text() == "id\n0\n1\n2\n"
    inventory_df = files.label_folder_inventory(spark, f"{mounted}/in")
    assert_rows_equal(inventory_df.drop("n_bytes"), [("", "ok", 1), ("", "ignored", 1)])
    parsed_df = read_in_ranges(
        FileTree(spark, f"{mounted}/in/list.tsv").listing, make_three_column_layout()
    )
    assert_rows_equal(
        record_rows(parsed_df).select("row_no", "a"), [(1, "0"), (2, "1"), (3, "2")]
    )


def test_read_list_preserves_user_columns_in_csv_and_xlsx(spark, tmp_path):
    sheet = sheet_row(2, ["status", "", "Status"]) + sheet_row(7, ["NA", "a,b"])
    contents = {
        "a.csv": '﻿status,,Status\r\nNA,"a,b"\r\n'.encode(),
        "b.XLSX": make_workbook(sheet),
    }
    for name in contents:
        result_df = files.read_list(spark, f"{write_files(tmp_path, contents)}/{name}")
        assert result_df.columns == ["row_no", "status", "_c1", "_c2"]
        assert_rows_equal(result_df, [(1, "NA", "a,b", None)])


@pytest.mark.parametrize(
    ("name", "content", "reason"),
    [
        ("a.tsv", b'a\tb\n1\t2\n3\t"open\n4\t5\n', "ends_inside_quotes"),
        ("a.tsv", b"a\tb\n1\t2\n\xff\n", "bad_encoding"),
        ("a.xlsx", b"cut", "bad_workbook"),
        pytest.param("a.csv", b"a,b\r" * 300_000, "no_header", id="no line ends"),
    ],
)
def test_malformed_list_is_rejected_with_reason(spark, tmp_path, name, content, reason):
    with pytest.raises(UnusableFileError, match=reason):
        files.read_list(spark, f"{write_files(tmp_path, {name: content})}/{name}")


def test_joins_uncached_shared_strings_and_drops_rows_of_corrupt_workbooks(
    spark, tmp_path
):
    rows = [
        ("x", "y", "z"),
        *((f"own {n}", "common", ["", "é"][n % 2]) for n in range(2500)),
    ]
    contents = {
        "good": make_shared_strings_workbook(rows),
        "cut": make_shared_strings_workbook(rows, "<row"),
    }
    contents["dangling"] = make_shared_strings_workbook(
        rows, '<row><c t="s"><v>99999</v></c></row>'
    )
    files_df = FileTree(spark, write_files(tmp_path, contents)).listing.files
    layout = Layout(
        ["a", "b", "c"], lambda header: [list(header.values()).index(h) for h in "xyz"]
    )
    parsed_df = workbooks.read_sheets(files_df, layout, kept_bytes=5000)
    assert_rows_equal(
        file_status_rows(parsed_df).select("file_name", "status"),
        [("good", "ok"), ("cut", "bad_workbook"), ("dangling", "bad_workbook")],
    )
    expected = [(n, a, b, c or None) for n, (a, b, c) in enumerate(rows[1:], 1)]
    assert_rows_equal(record_rows(parsed_df).select("row_no", "a", "b", "c"), expected)


def test_peak_memory_does_not_grow_with_sheet_row_count(tmp_path):
    def measure_peak_bytes(n_rows):
        rows = [(f"{n} " * 20, str(n), "common") for n in range(n_rows)]
        write_files(tmp_path, {"book": make_shared_strings_workbook(rows)})
        tracemalloc.start()
        with access.open_file((tmp_path / "book").as_uri()) as file:
            last_row, status_row = deque(
                workbooks.sheet_rows(
                    make_three_column_layout(), None, 10_000, "", file
                ),
                2,
            )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert (last_row["row_no"], status_row) == (n_rows - 1, {"status": "ok"})
        return peak_bytes

    assert measure_peak_bytes(20_000) < 1.2 * measure_peak_bytes(2000)


def test_storage_error_is_not_reported_as_corrupt_file(tmp_path):
    class FailingFile:
        def read_at(self, *_):
            raise OSError("made-up outage")

    write_files(tmp_path, {"book": make_workbook("")})
    with access.open_file((tmp_path / "book").as_uri()) as file:
        file.raw._file = FailingFile()
        with pytest.raises(access.StoreError):
            list(workbooks.sheet_rows(make_three_column_layout(), None, 0, "", file))


def test_executors_list_recursively_including_hidden_and_empty_files(
    spark, tmp_path, monkeypatch
):
    contents = {f"d{n % 7}/_e{n % 3}/.f{n}": b"x" * (n % 2) for n in range(300)} | {
        "top": b"top"
    }
    Path(tmp_path, "nothing/here").mkdir(parents=True)
    tree = FileTree(spark, [write_files(tmp_path, contents), f"{tmp_path}/top"])
    # Remove the only two functions the driver could use to list files.
    monkeypatch.delattr(stored, "hadoop_location")
    monkeypatch.delattr(stored, "visible_files")
    expected = [
        (0, f"file:{tmp_path}/{name}", len(content))
        for name, content in contents.items()
    ]
    expected.append((1, f"file:{tmp_path}/top", 3))
    assert_rows_equal(tree.listing.files.select("root", "path", "length"), expected)
    assert tree.listing.n_bytes == 156
    initial_fingerprint = tree.stamp()
    write_files(tmp_path, {"d1/._new": b""})
    assert tree.stamp() != initial_fingerprint


@pytest.mark.parametrize("n_examined", [0, 25, 1000])
def test_large_directory_listing_is_distributed_and_skips_broken_or_cyclic_symlinks(
    spark, tmp_path, monkeypatch, n_examined
):
    contents = {f"{n}.zip": b"x" * (n % 3) for n in range(200)}
    contents |= {f"sub{n}/inner": b"inner" for n in range(20)}
    folder = write_files(tmp_path, contents)
    symlinks = {
        "nowhere": "missing",
        "sub0/back": "..",
        "same": "2.zip",
        "twin": "sub1",
    }
    for name, target in symlinks.items():
        Path(folder, name).symlink_to(target)
    os.mkfifo(tmp_path / "pipe")
    monkeypatch.setattr(listing, "EXAMINED_PER_FOLDER", n_examined)
    file_listing = FileTree(spark, folder).listing
    file_sizes = {name: len(data) for name, data in contents.items()} | {
        "same": 2,
        "twin/inner": 5,
    }
    assert_rows_equal(
        file_listing.files.select("path", "length", unix_seconds("received_at")),
        [
            (f"file:{folder}/{name}", size, int(Path(folder, name).stat().st_mtime))
            for name, size in file_sizes.items()
        ],
    )
    assert file_listing.n_bytes == sum(file_sizes.values())


def test_listing_task_limits_stat_calls_and_streams_entries(tmp_path):
    folder = write_files(tmp_path, {f"{n}.zip": b"" for n in range(3000)})
    tracemalloc.start()
    has_size_counts = Counter(
        row["length"] == 0 for row in listing._entries(9, True, 0, f"file:{folder}")
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert has_size_counts == {True: 9, False: 2991} and peak_bytes < 50_000


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        files.label_folder_inventory(spark, f"{tmp_path}/missing")


def test_build_lists_directories_once_per_run_and_reads_only_new_files(
    spark, empty_dir, tmp_path, out, monkeypatch
):
    walk_calls, original_walk = [], listing._walk
    monkeypatch.setattr(
        listing, "_walk", lambda *args: walk_calls.append(args) or original_walk(*args)
    )
    build_settings = BuildSettings(
        ("FDA",), ("indication",), (str(tmp_path / "labels"),)
    )
    inputs = Inputs(spark, empty_dir)
    outputs = Outputs(spark, out)
    build = create_list_build(
        inputs, outputs, Responder(inputs["replies"]), build_settings
    )
    for name in ("a.zip", "_SUCCESS"):
        write_files(tmp_path / "labels", {name: make_label_zip()})
        build.run("labels")
    assert len(walk_calls) == 2
    assert_rows_equal(outputs.read("steps"), [("labels", "updated", 2, 1)])
