"""Checkpointed stages for long-running jobs, reused on restart unless they are stale."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelcast import codebook
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.inputs import InputTables
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study

log = logging.getLogger(__name__)


class StagedPipeline:
    """A sequence of persisted stages, each built from input tables and the previous stage.

    A completed stage records its row count and a fingerprint of the settings, its input files
    and the exact version of the previous stage. A stage is therefore rebuilt if it never
    completed, if one of its inputs changed, or if an upstream stage was rebuilt.
    """

    def __init__(
        self,
        inputs: InputTables,
        outputs: OutputTables,
        study: Study = STUDY,
        settings: object = None,
    ) -> None:
        self.inputs = inputs
        self.outputs = outputs
        self.study = study
        codebook_constants = {
            name: value for name, value in vars(codebook).items() if name.isupper()
        }
        self._upstream = repr((study, codebook_constants, settings))

    def run(
        self,
        name: str,
        input_names: Sequence[str],
        build: Callable[[], DataFrame],
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Return the next stage from its table, calling `build` only if it is missing or stale."""
        fingerprint_input = repr(
            (self._upstream, name, self.inputs.fingerprint(*input_names))
        )
        fingerprint = hashlib.sha256(fingerprint_input.encode()).hexdigest()
        table = self.outputs[name]
        previous_manifest = table.manifest()
        is_current = (
            previous_manifest is not None
            and previous_manifest.note.get("fingerprint") == fingerprint
        )
        if not is_current:
            metadata = {"fingerprint": fingerprint}
            table.write(
                build(), partition_by, metadata, count_rows=True, buckets=buckets
            )

        manifest = table.manifest()
        log.info(
            "%s %s: %d rows",
            "reused" if is_current else "built",
            name,
            manifest.note["rows"],
        )
        self._upstream = f"{fingerprint} {manifest.version}"
        return table.read()
