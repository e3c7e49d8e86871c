import os
import subprocess
import sys
from pathlib import Path

import zonetag
from tests.llm import samples
from zonetag.llm.__main__ import main

RUN_ALL = """
import sys
sys.path.insert(0, sys.argv[1])
from zonetag.llm.jobs import JOBS
from zonetag.session import build_session
settings = {"spark.master": "local[4]", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"}
spark = build_session(settings=settings | {"spark.checkpoint.dir": sys.argv[3]})
for job in JOBS.values():
    assert job(spark, sys.argv[2]).collect()
"""


def test_cli_runs_job_with_settings(spark, tmp_path):
    samples.create_documents_df(spark, [(1, "one two"), (2, "one")]).write.parquet(
        f"{tmp_path}/in/documents.parquet"
    )
    main(
        [
            "count_tokens",
            "--tables",
            f"{tmp_path}/in",
            "--result",
            f"{tmp_path}/out",
            "--set",
            "limit=1",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == [
        (1, 7, 2, True),
        (2, 3, 1, False),
    ]


def test_jobs_run_without_package_installed_on_executors(corpus, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        RUN_ALL,
        Path(zonetag.__file__).parents[1],
        corpus,
        tmp_path / "shared",
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
