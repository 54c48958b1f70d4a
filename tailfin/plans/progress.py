"""Sequential stage execution with progress tracking for resumable runs."""

import json
import logging
from collections.abc import Callable, Mapping

from tailfin.errors import StageError
from tailfin.sources.workspace import Workspace

log = logging.getLogger(__name__)


def run_stages(
    run_name: str,
    stages: Mapping[str, Callable[[], None]],
    workspace: Workspace,
    resume: bool = True,
    only_stage: str | None = None,
    fingerprint: Mapping[str, object] | None = None,
) -> None:
    """Run the stages in order; log the first failure and raise :class:`StageError`.

    A completion marker is written after each stage. If ``resume`` is true, the workspace's latest
    attempt is resumed when it is incomplete and has the same ``run_name`` and ``fingerprint`` of
    inputs and parameters. Otherwise a new attempt reruns every stage.
    ``only_stage`` runs a single stage against the stored tables without updating any markers.
    """
    if only_stage is not None:
        if only_stage not in stages:
            raise ValueError(
                f"The {run_name} run has the stages {list(stages)}, but no stage {only_stage!r}"
            )
        _run_stage(run_name, only_stage, stages[only_stage])
        return

    # Runs share their tables, so they also share one sequence of attempts.
    progress_dir = workspace.root / "progress"
    last_attempt = max(
        (int(name) for name in progress_dir.child_names() if name.isdigit()), default=0
    )
    attempt_dir = progress_dir / str(last_attempt)
    run_metadata = json.dumps({"run": run_name, **(fingerprint or {})})
    markers = set(attempt_dir.child_names())
    is_unfinished = "started" in markers and not set(stages) <= markers
    if not (
        resume
        and is_unfinished
        and (attempt_dir / "started").read_text() == run_metadata
    ):
        attempt_dir = progress_dir / str(last_attempt + 1)
        (attempt_dir / "started").write_text(run_metadata)
    for stage_name, stage in stages.items():
        if (attempt_dir / stage_name).exists():
            log.info("%s: stage %s was finished earlier", run_name, stage_name)
        else:
            _run_stage(run_name, stage_name, stage)
            (attempt_dir / stage_name).write_text("")


def _run_stage(run_name: str, stage_name: str, stage: Callable[[], None]) -> None:
    log.info("%s: starting stage %s", run_name, stage_name)
    try:
        stage()
    except Exception as error:
        log.error("%s: stage %s failed: %s", run_name, stage_name, error)
        raise StageError(
            f"Stage {stage_name} of the {run_name} run failed: {error}"
        ) from error
