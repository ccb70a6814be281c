"""End-to-end tests of the market study, from a directory of synthetic CSV files to the output tables."""

from datetime import date

import numpy as np
import pytest

from cointide.cli import main
from cointide.models.kmeans import PRICE_SPACE
from cointide.operators.runs import RunInputs, locate_files
from cointide.plans.files import (
    archived_study,
    check_runs,
    run_market_study,
    run_scenarios,
)
from cointide.plans.files_sql import STUDY_POINTS
from cointide.sources.file_tree import FileTree
from cointide.sources.tables import SCHEMAS, literal_table, read_table
from tests import odd_tables
from tests.clustering import assert_valid_group_clusters
from tests.support import (
    assert_matches_sql,
    assert_rows,
    interest_row,
    price_row,
    raw_prices,
    write_tables,
    write_tree,
)

SHARES = [(1, "gender", "women", 2021, 6.0), (1, "gender", "women", 2023, 9.0)]
EXPECTED_STATUS = [
    (1, "ready", 13, 1, 16, 15),
    (2, "no_overlap", 1, 1, 16, 0),
    (3, "ready", 1, 1, 3, 1),
    (4, "no_price_file", 0, 0, 16, 0),
    (5, "ready", 3, 0, 16, 2),
    (6, "bad_price_file", 0, 0, 16, 0),
    (7, "no_overlap", 0, 0, 0, 0),
    (8, "ready", 1, 0, 16, 1),
    (9, "bad_interest_file", 13, 1, 0, 0),
    (10, "no_interest_file", 13, 1, 0, 0),
    (11, "no_price_file", 0, 0, 0, 0),
    (12, "ready", 13, 1, 16, 15),
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_tree(tmp_path_factory.mktemp("tree"), odd_tables.files())


@pytest.fixture
def runs(spark, odd_dir):
    return read_table(spark, odd_dir, "file_runs")


def test_bad_inputs_affect_only_dependent_outputs_and_rerun_is_idempotent(
    spark, root, runs, tmp_path
):
    def read_outputs():
        return {
            table_dir.name: spark.read.parquet(str(table_dir)).collect()
            for table_dir in tmp_path.iterdir()
        }

    months = run_market_study(spark, root, runs, SHARES, tmp_path).collect()
    assert_valid_group_clusters(months, "run_id", PRICE_SPACE.features)
    points = [
        (date(2023, n + 1, 1), float(10 ** (n % 4) + n), 5.0 * n) for n in range(12)
    ]
    points += [(date(2023, 1, 1), 1.0, 0.0), (date(2023, 2, 1), 11.0, 0.0)]
    assert_rows(
        [row[1:5] for row in months if row.run_id == 1],
        [("RUN1", *point) for point in points],
    )

    first_outputs = read_outputs()
    assert_rows(first_outputs["labelled_months"], months)
    assert_rows(first_outputs["run_status"], EXPECTED_STATUS)
    assert {row.run_id for row in months} == {1, 3, 5, 8, 12}
    assert {row.run_id for row in first_outputs["annual_prices"]} == {
        1,
        2,
        3,
        9,
        10,
        12,
    }
    assert {row.run_id for row in first_outputs["interest_series"]} == {
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        12,
    }
    assert sorted(row.pct for row in first_outputs["profile_series"]) == [6, 7.5, 9]
    assert sum(row.n_months for row in first_outputs["regime_summary"]) == len(months)
    assert len(first_outputs["regime_chart"]) == len(months) + len(
        first_outputs["regime_summary"]
    )

    # Simulate the temporary file left by a job killed mid-write.
    write_tree(
        tmp_path, {"labelled_months/_temporary/0/task_1/part-1.parquet": "cut short"}
    )
    run_market_study(spark, root, runs, SHARES, tmp_path)
    for name, rows in read_outputs().items():
        assert_rows(rows, first_outputs[name])


def test_archived_study_matches_study_from_directory_tree(spark, root, runs, odd_dir):
    months_df = archived_study(spark, odd_dir)
    assert_matches_sql(
        months_df.drop("cluster", "regime", "n_rounds"), STUDY_POINTS, odd_dir
    )
    assert_rows(months_df, run_market_study(spark, root, runs))


def test_missing_root_directory_reports_status_without_raising(spark, root, runs):
    assert_rows(
        check_runs(spark, f"{root}/missing", runs),
        [(run[0], "no_price_file", 0, 0, 0, 0) for run in EXPECTED_STATUS],
    )


@pytest.mark.parametrize("n_more_runs", [0, 1001])
def test_opens_only_located_files_regardless_of_run_count(
    spark, runs, tmp_path, n_more_runs
):
    class SpyFileTree(FileTree):
        def heads(self, wanted=None):
            heads_df = super().heads(wanted)
            opened_paths.update(row.file_path for row in heads_df.collect())
            return heads_df

    extra_runs = [
        (100 + n, "A", "more", f"{n}.csv", "a", "timeline.csv")
        for n in range(n_more_runs)
    ]
    extra_files = {f"more/{run[3]}": "Date,Close\n2023-01-01,1" for run in extra_runs}
    opened_paths = set()
    tree = SpyFileTree(
        spark,
        write_tree(
            tmp_path, odd_tables.files() | extra_files | {"a/unrelated.gz": "?"}
        ),
    )
    all_runs_df = runs.union(literal_table(spark, extra_runs, SCHEMAS["file_runs"]))
    inputs = RunInputs.load(all_runs_df, tree)
    assert_rows(
        inputs.status(inputs.paired_months("first_day")),
        EXPECTED_STATUS + [(run[0], "ready", 1, 1, 16, 2) for run in extra_runs],
    )
    assert opened_paths == {
        row.found_path
        for row in locate_files(all_runs_df, tree.paths()).dropna().collect()
    }
    assert "a/unrelated.gz" not in opened_paths


def test_each_scenario_applies_only_its_own_overrides(spark, tmp_path):
    closes = [f"2030-{month:02}-01,{10**month}.1" for month in range(1, 7)] + [
        "01/15/2030,20.1",
        "2030-07-01,1e99",
    ]
    interest = [
        f"2030-{month:02},{value}"
        for month, value in enumerate([90, 90, 50, 50, 10, 10, 10], 1)
    ]
    root = write_tree(
        tmp_path / "tree",
        {
            "d/p.csv": "\n".join(["Date,Close", *closes]),
            "d/i.csv": "\n".join(["n", "m,t", *interest]),
        },
    )
    runs = literal_table(
        spark,
        [(1, "A", "d", "p.csv", "d", "i.csv"), (2, "B", "d", "none", "d", "i.csv")],
        SCHEMAS["file_runs"],
    )
    rows = sorted(run_scenarios(spark, root, runs, SHARES, tmp_path).collect())
    by_scenario = {
        name: [row for row in rows if row.scenario == name]
        for name in {row.scenario for row in rows}
    }

    assert_rows(
        [row[1:] for row in by_scenario["base"]], run_market_study(spark, root, runs)
    )
    assert [row.avg_close_price for row in by_scenario["narrow"]] == [
        float(np.float32(10**n + 0.1)) for n in range(1, 7)
    ]
    assert by_scenario["five"][-1].regime == "mania"
    assert [row.cluster for row in by_scenario["attention"]] == [2, 2, 1, 1, 0, 0, 0]
    assert by_scenario["whole_month"][0].avg_close_price == pytest.approx(15.1)
    assert spark.read.parquet(f"{tmp_path}/scenarios/five/profile_series").count() == 8
    n_changed = {
        name: sum(a.regime != b.regime for a, b in zip(months, by_scenario["base"]))
        for name, months in by_scenario.items()
    }
    expected = [
        (name, 1, len(months), len(months), n_changed[name])
        for name, months in by_scenario.items()
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/regime_changes"), expected)


def test_cli_applies_study_settings(spark, tmp_path):
    closes = [(f"{month:02}/01/2030", f"{month}00.1") for month in range(1, 6)]
    interest = [(f"2030-{month:02}", "7") for month in range(1, 6)]
    tree = {
        "d/p.csv": [("Date", "Close"), *closes],
        "d/i.csv": [("Note",), ("Month", "t"), *interest],
    }
    root = write_tree(
        tmp_path / "tree",
        {path: "\n".join(map(",".join, lines)) for path, lines in tree.items()},
    )
    data_dir = write_tables(
        tmp_path / "tables",
        price_rows=[price_row("ABC", *close) for close in closes],
        search_interest=[interest_row("t", *line) for line in interest],
    )
    settings = [
        "k=5",
        "seed=9",
        "names=a,b,c,d,e",
        "time_format=MM/dd/yyyy",
        "single_precision=true",
        "features=avg_close_price",
    ]
    options = [f"--set={setting}" for setting in settings] + ["--out", str(tmp_path)]
    main(
        [
            "study",
            "--files",
            root,
            "--run",
            "ABC",
            "d/p.csv",
            "d/i.csv",
            "--set=share_years=2020,2022",
            *options,
        ]
    )
    main(
        [
            "run",
            "market_regimes",
            "--data",
            data_dir,
            "--set=symbol=ABC",
            "--set=term=t",
            *options,
        ]
    )
    expected = [
        (float(np.float32(close)), name) for (_, close), name in zip(closes, "abcde")
    ]
    for table in ("labelled_months", "results/market_regimes"):
        assert (
            sorted(
                spark.read.parquet(f"{tmp_path}/{table}")
                .select("avg_close_price", "regime")
                .collect()
            )
            == expected
        )


def test_cli_runs_single_study(spark, root, tmp_path, capsys):
    lines = [
        "panel_id,trait,grp,yr,pct",
        "1,gender,men,2021,94",
        "1,gender,men,2023,91",
    ]
    (tmp_path / "shares.csv").write_text("\r\n".join(lines))
    run_args = [
        "--run",
        "ALP",
        "a/coins/alpha.csv",
        "a/timeline.csv",
        "--shares",
        f"{tmp_path}/shares.csv",
    ]
    main(
        [
            "study",
            "--files",
            root,
            *run_args,
            "-k",
            "2",
            "--pricing",
            "monthly_mean",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert "growth" in capsys.readouterr().out
    months_df = spark.read.parquet(f"{tmp_path}/out/labelled_months")
    assert_rows(
        months_df.select("symbol", "cluster").distinct(), [("ALP", 0), ("ALP", 1)]
    )
    assert months_df.filter("month(month_start) = 1").first().avg_close_price == 11
    assert (
        spark.read.parquet(f"{tmp_path}/out/profile_series")
        .filter("estimated")
        .first()
        .pct
        == 92.5
    )


def test_cli_jobs_run_import_and_stream_commands(
    spark, root, odd_dir, tmp_path, capsys
):
    main(["jobs"])
    assert "market_regimes" in capsys.readouterr().out

    movers_args = [
        "run",
        "top_monthly_movers",
        "--data",
        odd_dir,
        "--out",
        str(tmp_path),
    ]
    main([*movers_args, "--set", "n_places=2"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/results/top_monthly_movers")
        .select("place")
        .distinct(),
        [(1,), (2,)],
    )
    with pytest.raises(SystemExit, match="n_places"):
        main([*movers_args, "--set", "places=2"])

    main(["import", "--files", root, "--out", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/file_catalog").count() == len(
        odd_tables.files()
    )

    raw_prices(spark, ("A", "2030-01-01", "1")).write.parquet(f"{tmp_path}/landing")
    main(
        [
            "stream",
            "board",
            "--landing",
            f"{tmp_path}/landing",
            "--out",
            f"{tmp_path}/board",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/board/price_board").count() == 1
