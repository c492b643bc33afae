"""Check that jobs return the same result when injected failures force task retries."""

from pathlib import Path

import pytest
from pyspark import TaskContext

import corpus_pipeline
from ringledger.llm import queries, tasks
from tests.rows import collect_multiset


def _fail_first_attempts(monkeypatch) -> None:
    """Fail the first attempt of each ``map_batches`` task after it has processed all batches and written its files."""
    map_batches = tasks.map_batches

    def map_batches_with_failure(df, function, schema):
        def process_then_fail(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this attempt is lost")

        return map_batches(df, process_then_fail, schema)

    monkeypatch.setattr(tasks, "map_batches", map_batches_with_failure)


@pytest.mark.parametrize(
    ("job", "written"),
    [(corpus_pipeline.run, "*.records"), (queries.archived_pages, "*.warc.gz")],
    ids=["pipeline", "archives"],
)
def test_output_of_failed_task_attempts_is_ignored(
    spark, tiny_dir, tmp_path, monkeypatch, job, written
):
    def run_job(output_dir: Path):
        return collect_multiset(job(spark, tiny_dir, str(output_dir))), len(
            list(output_dir.rglob(written))
        )

    rows, num_files = run_job(tmp_path / "undisturbed")
    _fail_first_attempts(monkeypatch)
    assert rows and run_job(tmp_path / "retried") == (rows, 2 * num_files)
