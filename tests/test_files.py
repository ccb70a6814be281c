"""Tests for ingesting files from directory trees. All file contents are synthetic."""

import glob
import gzip
import re
from datetime import date, datetime, timedelta

import pytest

from cointide.plans import files, files_sql
from cointide.sources import file_tree
from cointide.sources.catalog import build_catalog
from cointide.sources.file_archive import FileArchive
from cointide.sources.file_tree import FileTree
from cointide.sources.interest_files import read_interest_files
from cointide.sources.price_files import (
    detect_price_layouts,
    price_lines,
    read_price_files,
)
from cointide.sources.tables import SCHEMAS, literal_table
from cointide.streaming.files import build_price_files_job
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows, write_tree

BETA = "Beta+ (v2.0) 100%"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_tree(
        tmp_path_factory.mktemp("tree") / "raw [ação] 1+1", odd_tables.files()
    )


def test_directory_catalog_matches_archive_catalog(spark, root, odd_dir):
    assert_matches_sql(
        files.catalog_folder(spark, root), files_sql.FILE_CATALOG, odd_dir
    )


@pytest.mark.parametrize("spelling", ["{}/", "file://{}"])
def test_paths_are_relative_regardless_of_root_format(spark, root, spelling):
    assert_rows(FileTree(spark, spelling.format(root)).paths(), zip(odd_tables.files()))


def test_price_import_resolves_columns_by_name_and_reports_skipped_files(
    spark, root, tmp_path
):
    quotes = files.import_price_files(spark, root, tmp_path)
    gamma_path = "a/coins history/coin_Gamma.csv"
    expected = [
        ("a/coins/2022 old/alpha.csv", "alpha", datetime(2022, 1, 1), 5.0),
        (f"a/coins/z/{BETA}.csv", BETA, datetime(2023, 2, 1), 7.0),
        (f"a/coins/b/{BETA}.csv", BETA, datetime(2023, 1, 1), 0.0),
        (gamma_path, "GAM", datetime(2023, 3, 1, 23, 59, 59), 2.0),
        (gamma_path, "coin_Gamma", datetime(2023, 3, 1, 23, 59, 59), 2.0),
        (gamma_path, "coin_Gamma", datetime(2023, 3, 2), 3.0),
        (gamma_path, "G,M", datetime(2023, 3, 3), 4.0),
    ]
    assert_rows(
        quotes.filter("file_path <> 'a/coins/alpha.csv'").drop("trade_date"), expected
    )
    assert quotes.count() == len(expected) + 13
    skipped = [(f"a/coins/{name}.csv", "empty") for name in ("empty", "blank")]
    skipped += [
        (f"a/coins/{name}.csv", "no_date_and_close")
        for name in ("lower", "semicolons", "[board] {1}")
    ]
    skipped += [
        (path, "no_date_and_close") for path in odd_tables.files() if "timeline" in path
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/file_prices_skipped"), skipped)


def test_interest_import_skips_only_preamble_lines(spark, root, tmp_path):
    result = files.import_interest_files(spark, root, tmp_path)
    export_metadata = ("a/timeline (2).csv", '"q", ok: (a)', "Land")
    expected = [
        (*export_metadata, date(2023, 1, 1), 5.0),
        (*export_metadata, date(2023, 2, 1), None),
        (*export_metadata, None, None),
        ("a/exports/timeline (3).csv", "plain term", None, None, 5.0),
    ]
    assert_rows(result.filter("file_path <> 'a/timeline.csv'"), expected)
    assert result.count() == len(expected) + 16
    skipped = [(f"a/exports/timeline ({n}).csv", "no_header") for n in (5, 6)]
    assert_rows(spark.read.parquet(f"{tmp_path}/file_interest_skipped"), skipped)


def test_reads_single_file_with_explicit_symbol_and_date_format(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {
            "deep/er/c[1].csv": "Date,Close\n03/17/2030,2",
            "c1.csv": "Date,Close\n03/17/2030,9",
        },
    )
    quotes = read_price_files(
        spark, root, glob.escape("c[1].csv"), "ABC", "MM/dd/yyyy"
    ).rows
    assert_rows(
        quotes,
        [("deep/er/c[1].csv", "ABC", datetime(2030, 3, 17), 2.0, date(2030, 3, 17))],
    )


@pytest.mark.parametrize("read", [read_price_files, read_interest_files])
def test_missing_root_raises_or_returns_empty_table_with_schema(spark, root, read):
    with pytest.raises(FileNotFoundError):
        read(spark, f"{root}/missing")
    missing = read(spark, f"{root}/missing", missing_ok=True)
    unmatched = read(spark, root, "no such name")
    assert missing.rows.dtypes == unmatched.rows.dtypes
    assert all(df.isEmpty() for df in [*missing, *unmatched])


def test_large_file_is_split_across_partitions(spark, tmp_path):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(3000)]
    file_contents = {
        "big.csv": "\n" * 5000
        + "Close,Date\r\n"
        + "".join(f"{n},{day}\r\n" for n, day in enumerate(days)),
        "timeline.csv": "Note" + "\n" * 5000 + "Month,term\n" + "2020-01,5\n" * 2000,
    }
    root = write_tree(tmp_path, file_contents)
    quotes = read_price_files(spark, root).rows
    assert_rows(
        quotes.select("trade_date", "close_price"), zip(days, map(float, range(3000)))
    )
    assert_rows(
        read_interest_files(spark, root).rows.groupBy("term", "interest").count(),
        [("term", 5.0, 2000)],
    )

    for split_bytes in (17, 4096):
        source = FileTree(spark, root, "big.csv", split_bytes=split_bytes)
        lines = (
            source.lines(source.heads(), skip=1)
            .selectExpr("line", "spark_partition_id() AS task")
            .collect()
        )
        assert sorted(row.line for row in lines) == sorted(
            f"{n},{day}" for n, day in enumerate(days)
        )
        assert len({row.task for row in lines}) > 4


def test_special_file_names_are_not_skipped_and_do_not_fail_batch(spark, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_old/e.csv",
        "BTC:USD.csv",
        "x=1/f.csv",
        "plain.csv.gz",
    ]
    file_contents = {
        f"d/{name}": f"Date,Close\n2030-01-01,{close}"
        for close, name in enumerate(names)
    }
    file_contents |= {
        "d/error.csv.gz": "<html>Not found</html>",
        "d/.old/timeline.csv": "Note\nMonth,t\n2030-01,5",
    }
    root = write_tree(tmp_path / "tree", file_contents)
    archive_df = literal_table(
        spark, file_contents.items(), "file_path string, file_text string"
    )
    expected = [
        (f"d/{name}", "2030-01-01", str(close)) for close, name in enumerate(names)
    ]
    for source in (FileTree(spark, root), FileArchive(archive_df)):
        assert_rows(
            price_lines(source, detect_price_layouts(source.heads())).drop("symbol"),
            expected,
        )
    assert_rows(
        build_catalog(FileTree(spark, root)), build_catalog(FileArchive(archive_df))
    )

    runs = [
        (n, "A", "d", name.rpartition("/")[2], "d", "timeline.csv")
        for n, name in enumerate([*names, "error.csv.gz"])
    ]
    statuses = [(n, "ready", 1, 1, 1, 1) for n in range(len(names))] + [
        (len(names), "bad_price_file", 0, 0, 1, 0)
    ]
    for source in (root, archive_df):
        assert_rows(
            files.check_runs(
                spark, source, literal_table(spark, runs, SCHEMAS["file_runs"])
            ),
            statuses,
        )

    log = build_price_files_job(spark, root, tmp_path / "stream").catch_up()
    assert_rows(
        log.select("file_path", "n_lines"), [(f"d/{name}", 1) for name in names[:-1]]
    )


def test_reads_complete_gzip_and_skips_truncated_gzip(spark, tmp_path):
    compressed = gzip.compress(
        ("Date,Close\n" + "".join(f"2030-01-01,{n}\n" for n in range(5000))).encode()
    )
    (tmp_path / "whole.csv").write_bytes(compressed)
    (tmp_path / "cut.csv").write_bytes(compressed[:-100])
    result = read_price_files(spark, tmp_path)
    assert_rows(result.rows.groupBy("file_path").count(), [("whole.csv", 5000)])
    assert_rows(result.skipped, [("cut.csv", "unreadable")])


def test_file_listing_is_distributed_and_plan_has_no_sort_or_join(
    spark, root, monkeypatch, capsys
):
    monkeypatch.setattr(file_tree, "FOLDERS_TO_SHARE", 2)
    monkeypatch.setattr(file_tree, "checkpoint", lambda df: df)
    tree = FileTree(spark, root)
    assert_rows(tree.paths(), zip(odd_tables.files()))
    price_lines(tree, detect_price_layouts(tree.heads())).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and not re.search(
        "Sort|Window|Join|LocalTableScan", plan
    )


def test_ambiguous_date_format_is_inferred_per_file(spark, tmp_path):
    lines_by_file = {
        "day.csv": [
            "13/01/2030,1",
            "13/01/2030,1",
            "01/14/2030,2",
            "02/03/2030,3",
            "02/03/2030,x",
        ],
        "tie.csv": ["13/01/2030,1", "01/14/2030,2", "02/03/2030,3"],
        "iso.csv": [
            "2030-01-01,1",
            "2030-01-01 10:30,2",
            " 2030-01-02T10:30:05-03:00,2",
            "2030-01-01Z,1",
            "30/02/2030,1",
            ",",
        ],
    }
    root = write_tree(
        tmp_path / "tree",
        {
            name: "\n".join(["Date,Close", *lines])
            for name, lines in lines_by_file.items()
        },
    )
    january_13 = datetime(2030, 1, 13)
    january_14 = datetime(2030, 1, 14)
    expected = [
        ("day.csv", "day_first", 4, 2, january_13, datetime(2030, 3, 2)),
        ("day.csv", "month_first", 1, 1, january_14, january_14),
        ("tie.csv", "day_first", 1, 1, january_13, january_13),
        ("tie.csv", "month_first", 2, 2, january_14, datetime(2030, 2, 3)),
        ("iso.csv", "strict", 1, 1, datetime(2030, 1, 1), datetime(2030, 1, 1)),
        (
            "iso.csv",
            "iso_other",
            2,
            2,
            datetime(2030, 1, 1, 10, 30),
            datetime(2030, 1, 2, 10, 30, 5),
        ),
        ("iso.csv", "unreadable", 3, 0, None, None),
    ]
    assert_rows(files.recover_dates(spark, root, tmp_path), expected)
    assert spark.read.parquet(f"{tmp_path}/recovered_prices").count() == 8
