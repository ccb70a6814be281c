import pytest
from pyspark.errors import AnalysisException

from cointide.llm import cli
from tests.llm.documents import make_numbered_docs
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    make_numbered_docs(spark, ["hello world", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_job(job, out_dir, *options):
        cli.main(
            [job, "--data", str(tmp_path), "--out", f"{tmp_path}/{out_dir}", *options]
        )
        return spark.read.parquet(f"{tmp_path}/{out_dir}")

    return run_job


def test_passes_options_to_job(run, tmp_path):
    for out_dir, cached in (("first", False), ("second", True)):
        counts = run("token_counts", out_dir, "--cache-dir", f"{tmp_path}/cache")
        assert_rows(
            counts.select("doc_id", "n_tokens", "cached"),
            [(0, 2, cached), (1, 0, cached)],
        )


def test_does_not_overwrite_existing_output_dir(run, spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("encoded_documents", "documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 2


@pytest.mark.parametrize("job", sorted(cli.JOBS))
def test_help_includes_job_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert cli.JOBS[job].__doc__ in " ".join(capsys.readouterr().out.split())
