from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from textwrap import dedent

from panelcast import cli, llm
from panelcast.sources.tables import Table


def test_cli_discovers_and_runs_llm_jobs(spark, documents, tmp_path):
    assert (
        len(cli.discover_jobs([llm])) == 13
        and not cli.discover_jobs([llm]).keys() & cli.discover_jobs().keys()
    )
    documents(["far too short"]).write.parquet(str(tmp_path / "documents.parquet"))
    command = f"quality_verdicts --data-dir {tmp_path} --result {tmp_path}/verdicts"
    cli.run(spark, **vars(cli.build_parser([llm]).parse_args(command.split())))
    row = Table(spark, tmp_path / "verdicts").read().first()
    assert (row.n_words, row.kept) == (3, False)


def test_executors_do_not_need_package_installed(tmp_path):
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(llm.__file__).parents[2])!r})
        from panelcast.llm.simhash import HammingSearch
        from panelcast.session import start_session
        fingerprints = start_session("local[2]").range(4).toDF("fingerprint")
        assert len(HammingSearch(radius=1).pairs(fingerprints).collect()) == 4
    """
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", dedent(script)]
    subprocess.run(command, cwd=tmp_path, env=env, check=True)
