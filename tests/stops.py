"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from contextlib import contextmanager

import pytest

from tillhouse.sources import files


class SimulatedCrash(BaseException):
    """Extends ``BaseException`` to bypass ``except Exception`` handlers, as a real crash would."""


@contextmanager
def stopped_before_publishing(path_part):
    """Crash the enclosed job just before it publishes a control file whose path contains ``path_part``."""
    original_publish = files.publish_text

    def publish_or_crash(spark, folder, name, text):
        if path_part in f"{folder}/{name}":
            raise SimulatedCrash
        original_publish(spark, folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "publish_text", publish_or_crash)
        yield
