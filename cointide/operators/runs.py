"""Study runs over raw files. A run specifies a symbol, a price file and an interest file, plus each file's folder.

All runs are processed together using joins, and a file shared by several runs is cleaned once. A missing or invalid
file yields no rows, so only the results that depend on it are empty and other processing continues.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cointide.functions.dates import is_new_year
from cointide.functions.paths import enclosing_folders, file_name
from cointide.operators.columns import round_to_float32
from cointide.operators.interest import parse_interest_rows
from cointide.operators.joins import find_hot_keys, salted_join
from cointide.operators.prices import MONTHLY_PRICING_METHODS, clean_quotes
from cointide.session import checkpoint, run_concurrently
from cointide.sources.file_archive import FileArchive
from cointide.sources.file_tree import FileTree
from cointide.sources.interest_files import detect_interest_layouts, interest_lines
from cointide.sources.price_files import detect_price_layouts, price_lines

FILE_ROLES = ("price", "interest")


def locate_files(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each run's two files by name, preferring a direct child of the folder over the first nested path.

    Each file is exploded to one row per ancestor folder. This turns a prefix search into an equi-join, so a file name
    that is common across the tree only matches runs that reference one of its ancestor folders.
    """
    file_specs = [
        struct(
            lit(role).alias("file_role"),
            col(f"{role}_dir").alias("folder"),
            col(f"{role}_file").alias("name"),
        )
        for role in FILE_ROLES
    ]
    path = col("file_path")
    direct_path = when(path == concat_ws("/", "folder", "name"), path)
    matches = (
        files.select(
            path,
            explode(enclosing_folders(path)).alias("folder"),
            file_name(path).alias("name"),
        )
        .groupBy("folder", "name")
        .agg(
            coalesce(F.min(direct_path), F.min(path)).alias("found_path"),
            count("*").alias("n_matches"),
        )
    )
    requested_files = runs.select("run_id", inline(array(*file_specs)))
    resolved_files = salted_join(
        requested_files, matches, ["folder", "name"], ["run_id"], "left"
    )
    return resolved_files.select(
        "run_id", "file_role", "found_path", "n_matches"
    ).fillna({"n_matches": 0})


@dataclass(frozen=True)
class RunInputs:
    """Runs with their resolved ``price_path`` and ``interest_path``, and the cleaned contents of those files.

    Duplicate lines in an interest file are collapsed into one row, with their count stored in ``weight``.
    """

    runs: DataFrame
    usable_price_files: DataFrame
    usable_interest_files: DataFrame
    quotes: DataFrame
    interest: DataFrame

    @classmethod
    def load(
        cls,
        runs: DataFrame,
        files: FileTree | FileArchive,
        time_format: str | None = None,
    ) -> "RunInputs":
        """Locate and clean the files referenced by ``runs``. No other files are opened."""
        files_by_run = locate_files(runs, files.paths()).groupBy("run_id")
        path_by_role = {
            role: when(col("file_role") == role, col("found_path"))
            for role in FILE_ROLES
        }
        paths = files_by_run.agg(
            *[F.max(path).alias(f"{role}_path") for role, path in path_by_role.items()]
        )
        resolved_runs = checkpoint(
            runs.select("run_id", "symbol").join(paths, "run_id")
        )

        def read_file_heads(path_col: str) -> DataFrame:
            return files.heads(
                resolved_runs.select(col(path_col).alias("file_path"))
                .dropna()
                .distinct()
            )

        def load_prices() -> tuple[DataFrame, DataFrame]:
            layouts = detect_price_layouts(read_file_heads("price_path"))
            return layouts, checkpoint(
                clean_quotes(price_lines(files, layouts), ["file_path"], time_format)
            )

        def load_interest() -> tuple[DataFrame, DataFrame]:
            layouts = detect_interest_layouts(read_file_heads("interest_path"))
            parsed = parse_interest_rows(interest_lines(files, layouts))
            return layouts, checkpoint(
                parsed.groupBy(*parsed.columns).agg(count("*").alias("weight"))
            )

        (price_files, quotes), (interest_files, interest) = run_concurrently(
            files.spark, load_prices, load_interest
        )
        return cls(
            resolved_runs,
            price_files.select(col("file_path").alias("price_path")),
            interest_files.select(col("file_path").alias("interest_path")),
            quotes.withColumnRenamed("file_path", "price_path"),
            interest.withColumnRenamed("file_path", "interest_path"),
        )

    def in_single_precision(self) -> "RunInputs":
        """Return a copy with closes and interest rounded to float32. Values that overflow count as unparseable."""
        quotes = round_to_float32(self.quotes, "close_price").dropna(
            subset=["close_price"]
        )
        return replace(
            self, quotes=quotes, interest=round_to_float32(self.interest, "interest")
        )

    def per_run(self, df: DataFrame, path_col: str) -> DataFrame:
        """Join each run to its file's rows on ``path_col``, which is ``price_path`` or ``interest_path``."""
        return salted_join(
            self.runs.select("run_id", "symbol", path_col), df, [path_col], ["run_id"]
        ).drop(path_col)

    def paired_months(self, pricing_method: str) -> DataFrame:
        """Join each run's interest rows to monthly prices computed with one of ``MONTHLY_PRICING_METHODS``."""
        prices = MONTHLY_PRICING_METHODS[pricing_method](self.quotes, ["price_path"])
        run_prices = salted_join(
            self.runs, prices, ["price_path"], ["run_id"], fans_out=True
        )
        hot_files = find_hot_keys(self.runs, ["interest_path"])
        joined = salted_join(
            run_prices,
            self.interest,
            ["interest_path", "month_start"],
            ["run_id"],
            hot=hot_files,
        )
        return joined.select(
            "run_id", "symbol", "month_start", "avg_close_price", "interest", "weight"
        )

    def status(self, paired_months: DataFrame) -> DataFrame:
        """Return each run's row counts per stage and its status: the first failure reason, or ``ready``."""
        quote_counts = self.quotes.groupBy("price_path").agg(
            count("*").alias("n_prices"),
            count_if(is_new_year("trade_date")).alias("n_annual"),
        )
        line_counts = self.interest.groupBy("interest_path").agg(
            F.sum("weight").alias("n_interest")
        )
        price_files = self.usable_price_files.join(
            quote_counts, "price_path", "left"
        ).fillna(0)
        interest_files = self.usable_interest_files.join(
            line_counts, "interest_path", "left"
        ).fillna(0)
        run_price_counts = salted_join(
            self.runs, price_files, ["price_path"], ["run_id"], "left"
        )
        hot_files = find_hot_keys(self.runs, ["interest_path"])
        run_counts = salted_join(
            run_price_counts,
            interest_files,
            ["interest_path"],
            ["run_id"],
            "left",
            hot_files,
        )
        status = (
            when(col("price_path").isNull(), "no_price_file")
            .when(col("n_prices").isNull(), "bad_price_file")
            .when(col("interest_path").isNull(), "no_interest_file")
            .when(col("n_interest").isNull(), "bad_interest_file")
            .when(col("n_joined").isNull(), "no_overlap")
            .otherwise("ready")
        )
        return (
            run_counts.join(
                paired_months.groupBy("run_id").agg(F.sum("weight").alias("n_joined")),
                "run_id",
                "left",
            )
            .select(
                "run_id",
                status.alias("status"),
                "n_prices",
                "n_annual",
                "n_interest",
                "n_joined",
            )
            .fillna(0)
        )
