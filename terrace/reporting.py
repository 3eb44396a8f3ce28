"""Per-step run results for logging and alerting."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

logger = logging.getLogger("terrace")


@dataclass
class StepResult:
    """The result of one step: its metrics, duration and error, if any."""

    step: str
    figures: dict[str, object] = field(default_factory=dict)
    error: Exception | None = None
    seconds: float = 0.0

    def __str__(self) -> str:
        metrics = "".join(f" {name}={value}" for name, value in self.figures.items())
        status = f"failed: {self.error}" if self.error else "ok"
        return f"{self.step}{metrics} ({self.seconds:.1f}s) {status}"


class RunLog:
    """Collects a run's step results, logging each and passing it to ``notify`` if provided."""

    def __init__(self, notify: Callable[[StepResult], None] | None = None):
        self.outcomes: list[StepResult] = []
        self._notify = notify

    @property
    def failures(self) -> list[StepResult]:
        """The results of the failed steps."""
        return [result for result in self.outcomes if result.error]

    @contextmanager
    def step(self, name: str, **metrics: object) -> Iterator[dict[str, object]]:
        """Time a step and record its result. Yields a mutable metrics dict and re-raises errors."""
        result = StepResult(name, metrics)
        start_time = time.monotonic()
        try:
            yield result.figures
        except Exception as error:
            result.error = error
            raise
        finally:
            result.seconds = time.monotonic() - start_time
            self.outcomes.append(result)
            logger.log(logging.ERROR if result.error else logging.INFO, "%s", result)
            if self._notify:
                self._notify(result)
