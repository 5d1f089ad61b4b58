"""Tests for cluster requirements: shared storage, package distribution and task retries."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

import deckvision
from deckvision import runtime

REPO_ROOT = str(Path(deckvision.__file__).parents[1])


def make_stub_session(master: str, checkpoint_dir: str | None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_stub_session("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert recorded_dirs == ["hdfs:///shared/"]


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    assert Path(runtime.shared_folder(make_stub_session("local[2]", None)[0])).is_dir()
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        runtime.shared_folder(make_stub_session("yarn", None)[0])


def run_in_subprocess(module: str, working_dir: Path) -> None:
    """Run a module's ``main`` in a subprocess with this repository off the workers' PYTHONPATH."""
    script = f"import sys; sys.path.insert(0, {REPO_ROOT!r}); "
    script += f"from tests.support.{module} import main; main()"
    entries = [
        Path(p).resolve()
        for p in os.environ.get("PYTHONPATH", "").split(os.pathsep)
        if p
    ]
    python_path = os.pathsep.join(
        str(entry) for entry in entries if entry != Path(REPO_ROOT).resolve()
    )
    environment = os.environ | {"PYTHONPATH": python_path}
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=working_dir,
        env=environment,
        capture_output=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
