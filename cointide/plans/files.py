"""Jobs on raw files, including the end-to-end pipeline from CSV files to labelled market regimes."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cointide.models.regimes import regime_changes, label_regimes_per_run
from cointide.operators import date_forms, reports
from cointide.operators.joins import repeat_rows
from cointide.operators.prices import filter_new_year_quotes
from cointide.operators.runs import RunInputs, locate_files
from cointide.operators.shares import SharesInput
from cointide.plans.shares import save_profile_chart
from cointide.session import checkpoint, run_concurrently
from cointide.settings import FILE_STUDY, SCENARIOS, StudySettings
from cointide.sources.catalog import build_catalog
from cointide.sources.file_archive import FileArchive
from cointide.sources.file_tree import FileTree, LoadedFiles
from cointide.sources.interest_files import INTEREST_FILE_GLOB, read_interest_files
from cointide.sources.price_files import (
    PRICE_FILE_GLOB,
    detect_price_layouts,
    price_lines,
    read_price_files,
)
from cointide.sources.sinks import resolve_output_folder, save_table
from cointide.sources.tables import read_table


def file_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the layout, line count and size of every archived raw file."""
    return save_table(
        build_catalog(FileArchive(read_table(spark, data_dir, "data_files"))),
        out_dir,
        "file_catalog",
    )


def locate_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the paths of each run's price and interest files in the raw file archive."""
    return locate_files(
        read_table(spark, data_dir, "file_runs"),
        read_table(spark, data_dir, "data_files"),
    )


def archived_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StudySettings = FILE_STUDY,
) -> DataFrame:
    """Run the full study on the archived raw files for every configured run."""
    archive, runs, shares = (
        read_table(spark, data_dir, t)
        for t in ("data_files", "file_runs", "investor_shares")
    )
    return run_market_study(spark, archive, runs, shares, out_dir, settings)


def archived_study_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stage row counts and any failure reason for each configured run on the archived raw files."""
    return check_runs(
        spark,
        read_table(spark, data_dir, "data_files"),
        read_table(spark, data_dir, "file_runs"),
    )


def catalog_folder(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Save the layout, line count and size of every file under ``root``."""
    return save_table(build_catalog(FileTree(spark, root)), out_dir, "file_catalog")


def import_price_files(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    name_glob: str = PRICE_FILE_GLOB,
    time_format: str | None = None,
) -> DataFrame:
    """Save the cleaned quotes from all price files under ``root``, along with a list of skipped files."""
    loaded = read_price_files(spark, root, name_glob, time_format=time_format)
    return _save_loaded_files(
        loaded, resolve_output_folder(spark, out_dir), "file_prices"
    )


def recover_dates(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    name_glob: str = PRICE_FILE_GLOB,
) -> DataFrame:
    """Summarise the date formats of each price file under ``root`` and save the quotes that strict parsing drops."""
    tree = FileTree(spark, root, name_glob)
    classified = checkpoint(
        date_forms.classify_date_formats(
            price_lines(tree, detect_price_layouts(tree.heads()))
        )
    )
    save_table(date_forms.recover_quotes(classified), out_dir, "recovered_prices")
    return date_forms.summarise_date_formats(classified)


def import_interest_files(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    name_glob: str = INTEREST_FILE_GLOB,
) -> DataFrame:
    """Save the rows from all search-interest exports under ``root``, along with a list of skipped files."""
    return _save_loaded_files(
        read_interest_files(spark, root, name_glob),
        resolve_output_folder(spark, out_dir),
        "file_interest",
    )


def check_runs(
    spark: SparkSession,
    files: str | DataFrame,
    runs: DataFrame,
    settings: StudySettings = FILE_STUDY,
) -> DataFrame:
    """Return the ``run_status`` table of ``run_market_study`` without fitting models or writing output."""
    inputs = _apply_precision(
        _load_runs(spark, files, runs, settings.time_format), settings
    )
    return inputs.status(inputs.paired_months(settings.pricing))


def run_market_study(
    spark: SparkSession,
    files: str | DataFrame,
    runs: DataFrame,
    shares: SharesInput = (),
    out_dir: str | None = None,
    settings: StudySettings = FILE_STUDY,
) -> DataFrame:
    """Run the full study for every run and return the labelled months.

    ``files`` is a root directory or a table of archived files. The following tables are written to ``out_dir``,
    overwriting output from any earlier or interrupted call: ``run_status``, ``annual_prices``, ``interest_series``,
    ``profile_series``, ``rejected_profile_series``, ``labelled_months``, ``regime_summary`` and ``regime_chart``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    labelled_months, _ = run_concurrently(
        spark,
        lambda: _save_run_tables(
            _load_runs(spark, files, runs, settings.time_format), out_dir, settings
        ),
        lambda: save_profile_chart(spark, shares, out_dir, settings.share_years),
    )
    return labelled_months


def run_scenarios(
    spark: SparkSession,
    files: str | DataFrame,
    runs: DataFrame,
    shares: SharesInput = (),
    out_dir: str | None = None,
    scenarios: Mapping[str, StudySettings] = SCENARIOS,
) -> DataFrame:
    """Run the ``run_market_study`` pipeline per scenario and return all labelled months with a ``scenario`` column.

    Each scenario's tables are written to ``scenarios/NAME`` in ``out_dir``. ``regime_changes`` counts the months whose
    label differs from the first scenario's. The files are read once per distinct time format.
    """
    if not scenarios or not all(
        name.replace("-", "_").isidentifier() for name in scenarios
    ):
        raise ValueError(
            "Give at least one scenario, named by letters, digits, dashes and underscores."
        )
    out_dir, formats = resolve_output_folder(spark, out_dir), list(
        {settings.time_format for settings in scenarios.values()}
    )
    inputs = dict(
        zip(
            formats,
            run_concurrently(
                spark,
                *[partial(_load_runs, spark, files, runs, fmt) for fmt in formats],
            ),
        )
    )

    def run_scenario(name: str, settings: StudySettings) -> DataFrame:
        scenario_dir = f"{out_dir}/scenarios/{name}"
        save_profile_chart(spark, shares, scenario_dir, settings.share_years)
        labelled = _save_run_tables(
            inputs[settings.time_format], scenario_dir, settings
        )
        return labelled.select(lit(name).alias("scenario"), "*")

    months = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(run_scenario, *item) for item in scenarios.items()]
        ),
    )
    save_table(regime_changes(months, next(iter(scenarios))), out_dir, "regime_changes")
    return months


def _save_run_tables(
    inputs: RunInputs, out_dir: str, settings: StudySettings
) -> DataFrame:
    inputs = _apply_precision(inputs, settings)
    annual_prices = reports.build_annual_price_chart(
        inputs.per_run(filter_new_year_quotes(inputs.quotes), "price_path")
    )
    interest = repeat_rows(inputs.per_run(inputs.interest, "interest_path"), "weight")
    labelled_months, *_ = run_concurrently(
        inputs.runs.sparkSession,
        lambda: _save_regimes(inputs, out_dir, settings),
        lambda: save_table(annual_prices, out_dir, "annual_prices"),
        lambda: save_table(
            reports.build_interest_chart(interest, ["run_id", "term", "geo"]),
            out_dir,
            "interest_series",
        ),
    )
    return labelled_months


def _save_regimes(
    inputs: RunInputs, out_dir: str, settings: StudySettings
) -> DataFrame:
    spark = inputs.runs.sparkSession
    paired_months = checkpoint(inputs.paired_months(settings.pricing))
    labelled, _ = run_concurrently(
        spark,
        lambda: save_table(
            label_regimes_per_run(paired_months, settings), out_dir, "labelled_months"
        ),
        lambda: save_table(inputs.status(paired_months), out_dir, "run_status"),
    )
    summary = reports.summarize_regimes(labelled, settings.k, ["run_id"]).orderBy(
        "run_id", "cluster"
    )
    run_concurrently(
        spark,
        lambda: save_table(summary, out_dir, "regime_summary"),
        lambda: save_table(
            reports.regime_chart(labelled, ["run_id"]), out_dir, "regime_chart"
        ),
    )
    return labelled


def _load_runs(
    spark: SparkSession, files: str | DataFrame, runs: DataFrame, time_format: str
) -> RunInputs:
    source = (
        FileArchive(files)
        if isinstance(files, DataFrame)
        else FileTree(spark, files, missing_ok=True)
    )
    return RunInputs.load(runs, source, time_format)


def _apply_precision(inputs: RunInputs, settings: StudySettings) -> RunInputs:
    return inputs.in_single_precision() if settings.single_precision else inputs


def _save_loaded_files(loaded: LoadedFiles, out_dir: str, table_name: str) -> DataFrame:
    saved_df, _ = run_concurrently(
        loaded.rows.sparkSession,
        lambda: save_table(loaded.rows, out_dir, table_name),
        lambda: save_table(loaded.skipped, out_dir, f"{table_name}_skipped"),
    )
    return saved_df
