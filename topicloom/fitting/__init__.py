"""Distributed LDA fitting with MAP expectation-maximisation or online variational Bayes."""

from topicloom.cluster import fits_broadcast, fits_task
from topicloom.fitting.em import EmFit
from topicloom.fitting.online import OnlineFit, Schedule
from topicloom.fitting.resident import ResidentEmFit, ResidentOnlineFit
from topicloom.fitting.resumable import ResumableFit
from topicloom.fitting.sharded import ShardedFit, init_random_model
from topicloom.fitting.slabs import max_terms_per_partition
from topicloom.fitting.training_set import TrainingSet
from topicloom.model import Model, TopicModel
from topicloom.settings import EM, RunSettings
from topicloom.sharded_model import ShardedModel, to_sharded_model

__all__ = [
    "EmFit",
    "OnlineFit",
    "ResumableFit",
    "Schedule",
    "TrainingSet",
    "continue_fit",
    "fit_model",
    "start_fit",
]


def continue_fit(
    train: TrainingSet,
    start: Model,
    optimizer: str,
    checkpoint_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> ResumableFit:
    """Create a fit that warm-starts from a model of any size. ``schedule`` applies only to the online optimizer.

    Small fits aggregate on the driver; larger ones keep their state on the executors. If even the weights for one
    partition's terms do not fit in task memory, the documents are processed in blocks.
    """
    vocab_size = len(start.vocabulary)
    if optimizer == EM:
        if EmFit.suits(train, start):
            return EmFit(train, start, checkpoint_dir)
        if fits_task(vocab_size * start.k) or fits_task(
            max_terms_per_partition(train.slabs, vocab_size) * start.k
        ):
            return ResidentEmFit(train, start, checkpoint_dir)
    elif OnlineFit.suits(train, start):
        return OnlineFit(train, start, checkpoint_dir, schedule)
    elif fits_task(vocab_size * start.k):
        return ResidentOnlineFit(train, start, checkpoint_dir, schedule)
    sharded_model = (
        start
        if isinstance(start, ShardedModel)
        else to_sharded_model(train.spark, start)
    )
    return ShardedFit(train, sharded_model, optimizer, checkpoint_dir, schedule)


def start_fit(
    train: TrainingSet, settings: RunSettings, checkpoint_dir: str | None = None
) -> ResumableFit:
    """Create a randomly initialized fit, for callers that need to inspect intermediate results."""
    fits_in_memory = fits_broadcast(len(train.vocabulary) * settings.k)
    initial_model = (
        TopicModel.random(train.vocabulary, settings)
        if fits_in_memory
        else init_random_model(train, settings)
    )
    return continue_fit(train, initial_model, settings.optimizer, checkpoint_dir)


def fit_model(
    train: TrainingSet, settings: RunSettings, checkpoint_dir: str | None = None
) -> Model:
    """Fit a model. If interrupted, the same call with the same ``checkpoint_dir`` resumes from the last checkpoint."""
    with start_fit(train, settings, checkpoint_dir) as fit:
        model = fit.run_to(settings.iterations)
        fit.discard_checkpoint()
    return model
