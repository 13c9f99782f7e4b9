"""Run manifests, failure records and notifications. The scheduler handles delivery, such as by email."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from funnelworks.storage import Journal, Location, Record


def write_manifest(output: Location, metrics: Mapping[str, object]) -> Record:
    """Append a run's metrics and timestamp to the job's ``manifest`` folder."""
    return Journal(output / "manifest").append({"generado_utc": _now(), **metrics})


@contextmanager
def failure_notice(output: Location, job: str) -> Iterator[None]:
    """Record any exception in ``failures`` and re-raise it, so a stale report is not mistaken for a fresh one."""
    try:
        yield
    except Exception as error:
        record = {
            "generado_utc": _now(),
            "trabajo": job,
            "error": f"{type(error).__name__}: {error}",
        }
        Journal(output / "failures").append(record)
        raise


def queue_notice(output: Location, notification: Mapping[str, object]) -> Record:
    """Append a notification to the job's ``outbox`` folder."""
    return Journal(output / "outbox").append({"generado_utc": _now(), **notification})


def _now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")
