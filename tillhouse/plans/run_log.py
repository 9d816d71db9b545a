"""Stage-level run log for resuming interrupted multi-stage jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import BIGINT, INT, TEXT, build_schema
from tillhouse.sources.journal import Journal

RUN_LOG_SCHEMA = build_schema(
    stage_no=INT, stage=TEXT, attempt=INT, status=TEXT, result_rows=BIGINT
)
_ATTEMPTS_SCHEMA = build_schema(attempt=INT, first_stage=TEXT)


class RunLog:
    """Tracks the completed and failed stages of a run, with their attempt numbers."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._stages = Journal(spark, f"{log_dir}/stages", RUN_LOG_SCHEMA)
        self._attempts = Journal(spark, f"{log_dir}/attempts", _ATTEMPTS_SCHEMA)

    def resume(
        self, stages: Mapping[str, Callable[[], int]], stop_after: str | None = None
    ) -> None:
        """Run the pending stages in order, up to and including ``stop_after`` if given.

        Each stage returns its output row count. Success is logged only after the stage returns, so
        stages must be idempotent.
        """
        stage_names = list(stages)
        if stop_after is not None:
            if stop_after not in stage_names:
                raise ValueError(
                    f"Unknown stage {stop_after}; the stages are {', '.join(stage_names)}"
                )
            stage_names = stage_names[: stage_names.index(stop_after) + 1]
        completed = self._stages.names()
        pending = [
            (stage_no, name)
            for stage_no, name in enumerate(stage_names, start=1)
            if name not in completed
        ]
        if not pending:
            return

        attempt = len(self._attempts.names()) + 1
        self._attempts.append(
            str(attempt), {"attempt": attempt, "first_stage": pending[0][1]}
        )
        for stage_no, name in pending:
            entry = {"stage_no": stage_no, "stage": name, "attempt": attempt}
            try:
                result_rows = stages[name]()
            except Exception:
                self._stages.append(
                    f"{name}-failed-{attempt}",
                    entry | {"status": "FAILED", "result_rows": None},
                )
                raise
            self._stages.append(
                name, entry | {"status": "SUCCESS", "result_rows": result_rows}
            )

    def has_failed(self, stage: str) -> bool:
        """Return whether this stage failed in an earlier attempt."""
        return any(name.startswith(f"{stage}-failed-") for name in self._stages.names())

    def read(self) -> DataFrame:
        """Return one row per completed stage and one per failure."""
        return self._stages.read().orderBy("stage_no", "attempt")
