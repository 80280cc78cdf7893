"""Training loop shared by both optimizers, with periodic checkpointing and resumption after an interruption."""

import hashlib
import io
import logging
from abc import ABC, abstractmethod
from dataclasses import replace
from typing import Self

import numpy as np

from topicloom.cluster import get_shared_dir
from topicloom.fitting.training_set import TrainingSet
from topicloom.model import Model
from topicloom.settings import CHECKPOINT_INTERVAL
from topicloom.sources import files

_MODEL_FILE = "model.npz"

log = logging.getLogger(__name__)


class ResumableFit(ABC):
    """A resumable training run, used as a context manager. ``model`` holds the current model.

    Checkpoints are written to ``folder``, which is named by a hash of the corpus, initial model and settings. A fit
    recreated with the same ``checkpoint_dir`` therefore finds its own checkpoints and never those of another fit.
    Without a ``checkpoint_dir``, checkpoints are written to the cluster's shared directory and deleted on exit.
    """

    def __init__(
        self,
        train: TrainingSet,
        start: Model,
        checkpoint_dir: str | None,
        *settings: object,
    ) -> None:
        self.train = train
        self.model = replace(start, iterations=0)
        fit_key = (
            train.documents,
            train.checksum,
            start.optimizer,
            start.alpha.tolist(),
            start.beta,
            *settings,
        )
        hash_inputs = [
            repr(fit_key).encode(),
            *(array.tobytes() for array in start.arrays.values()),
        ]
        digest = hashlib.sha256(b"".join(hash_inputs)).hexdigest()[:20]
        self._scratch = (
            None
            if checkpoint_dir
            else files.UniqueDirectory(train.spark, get_shared_dir(train.spark), "fit")
        )
        self.folder = (
            self._scratch.path if self._scratch else f"{checkpoint_dir}/fit-{digest}"
        )
        self._saved_iterations = 0
        self._own_checkpoint: files.UniqueDirectory | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release()
        if self._scratch:
            self._scratch.remove()

    def run_to(self, iterations: int) -> Model:
        """Train up to a total of ``iterations`` iterations, skipping those already covered by a checkpoint."""
        if not self._scratch:
            self._resume(iterations)
        while self.model.iterations < iterations:
            if self.model.iterations % CHECKPOINT_INTERVAL == 0:
                self.checkpoint()
            self.model = replace(self._step(), iterations=self.model.iterations + 1)
        return self.model

    def look_at(self, iterations: int) -> Model:
        """Like ``run_to``, but without collecting the weights. The model is valid until the fit advances or ends."""
        return self.run_to(iterations)

    def checkpoint(self) -> None:
        """Save the current state, replacing this fit's last checkpoint. The model file is written last to commit it."""
        if self.model.iterations == self._saved_iterations:
            return
        output_dir = files.UniqueDirectory(
            self.train.spark, self.folder, f"iteration-{self.model.iterations:06d}"
        )
        buffer = io.BytesIO()
        np.savez(buffer, **self._save(output_dir.path))
        files.write_bytes(
            self.train.spark, f"{output_dir.path}/{_MODEL_FILE}", buffer.getvalue()
        )
        if self._own_checkpoint is not None:
            self._own_checkpoint.remove()
        self._own_checkpoint, self._saved_iterations = output_dir, self.model.iterations
        log.info(
            "checkpoint after %d iterations in %s",
            self.model.iterations,
            output_dir.path,
        )

    def discard_checkpoint(self) -> None:
        """Delete the last checkpoint written by this instance. Checkpoints from earlier runs are kept."""
        if self._own_checkpoint is not None:
            self._own_checkpoint.remove()
            self._own_checkpoint = None

    def _resume(self, max_iterations: int) -> None:
        for name in reversed(
            files.list_names(self.train.spark, self.folder, "iteration-")
        ):
            iterations = int(name.split("-")[1])
            path = f"{self.folder}/{name}"
            in_range = self.model.iterations < iterations <= max_iterations
            if in_range and (
                model_bytes := files.read_bytes(
                    self.train.spark, f"{path}/{_MODEL_FILE}"
                )
            ):
                self.model, self._saved_iterations = (
                    replace(self.model, iterations=iterations),
                    iterations,
                )
                self._load(path, dict(np.load(io.BytesIO(model_bytes))))
                log.info("resuming after %d iterations from %s", iterations, path)

    @abstractmethod
    def _step(self) -> Model:
        """Run one iteration and return the resulting model."""

    def _save(self, path: str) -> dict[str, np.ndarray]:
        """Write a checkpoint's tables, and return the arrays for its model file."""
        self._save_documents(path)
        return self.model.arrays

    def _load(self, path: str, arrays: dict[str, np.ndarray]) -> None:
        """Restore state from the tables and arrays produced by ``_save``."""
        self.model = replace(self.model, **arrays)
        self._load_documents(path)

    def _save_documents(self, path: str) -> None:
        """Write the optimizer's per-document state, if any."""

    def _load_documents(self, path: str) -> None:
        """Restore the per-document state written by ``_save_documents``."""

    def _release(self) -> None:
        """Release the fit's resources on the executors."""
