"""Batch training of multiple recipes on multiple splits, in shared passes over the dataset."""

import logging
from collections import defaultdict
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial
from typing import Any, NamedTuple, Protocol

import numpy as np

from tallymill.functions.hashing import SALTED_HASH_RANGE
from tallymill.models.examples import Block, Draw, Examples, Guess, Sum
from tallymill.models.moments import ClassMoments, compute_training_moments
from tallymill.models.preparation import Affine, Preparation
from tallymill.models.rules import CenterRule, KernelRule, LinearRule
from tallymill.operators.splits import Split

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSummary:
    """Statistics, preprocessing and salt for a split's training rows, known before the first pass."""

    moments: ClassMoments
    prepare: Affine
    salt: int

    @property
    def center(self) -> np.ndarray:
        """The mean of the preprocessed features."""
        return self.prepare.apply(self.moments.pooled.mean)

    @property
    def variances(self) -> np.ndarray:
        """The variance of each preprocessed feature."""
        return np.diag(
            self.prepare.matrix.T @ self.moments.pooled.covariance @ self.prepare.matrix
        )

    def far_points(self, count: int) -> np.ndarray:
        """Return preprocessed outlier points for the ``count`` features with the most extreme z-scores.

        Each point is the mean with one feature set to its most extreme value.
        """
        pooled = self.moments.pooled
        min_offsets = pooled.least - pooled.mean
        max_offsets = pooled.greatest - pooled.mean
        deviations = np.where(max_offsets > -min_offsets, max_offsets, min_offsets)
        used_indices = np.flatnonzero(self.prepare.matrix.any(axis=1))
        squared_z_scores = (
            deviations[used_indices] ** 2 / np.diag(pooled.covariance)[used_indices]
        )
        top_indices = used_indices[np.argsort(-squared_z_scores, kind="stable")[:count]]
        return self.prepare.apply(pooled.mean + np.diag(deviations)[top_indices])


class Fitted(NamedTuple):
    """A decision function on the preprocessed features, and its final objective value."""

    rule: LinearRule | KernelRule | CenterRule
    objective: float | None = None


# A learner yields requests over its preprocessed training rows and receives the results via send().
Learner = Generator[Sum | Draw, Any, list[Fitted]]


class Classifier(Protocol):
    """The hyperparameters of a model type, as a frozen dataclass."""

    @property
    def family(self) -> "Classifier":
        """The representative of all classifiers that one learner can train together."""

    def learn(
        self, members: Sequence["Classifier"], training: TrainingSummary
    ) -> Learner:
        """Fit the ``members`` of this family."""


@dataclass(frozen=True)
class Recipe:
    """A complete model specification: preprocessing config and classifier hyperparameters."""

    preparation: Preparation
    classifier: Classifier

    def with_parameters(self, **parameters: Any) -> "Recipe":
        """Return a copy with parameters of either stage overridden. Unknown names raise ValueError."""
        stages = self.preparation, self.classifier
        field_names = [{field.name for field in fields(stage)} for stage in stages]
        if unknown := sorted(parameters.keys() - set.union(*field_names)):
            raise ValueError(f"Unknown parameters: {', '.join(unknown)}")
        overrides = [
            {name: parameters[name] for name in names & parameters.keys()}
            for names in field_names
        ]
        return Recipe(
            *[replace(stage, **override) for stage, override in zip(stages, overrides)]
        )


class Fit(NamedTuple):
    """Classifiers of one family trained on the same preprocessed rows of one split."""

    split_no: int
    training: TrainingSummary
    members: list[Classifier]


# Recipe indices, grouped by preprocessing config and then by classifier family.
_RecipeGroups = dict[Preparation, dict[Classifier, list[int]]]


class BatchTrainer:
    """Fits every recipe on the training rows of every split. No test data leaks into any stage.

    A batch of fits takes as many passes as its slowest model. Equivalent recipes, such as a
    variance fraction and the component count it resolves to, are fitted once. ``results`` holds the
    models for each of the ``fits``, and ``places`` maps (split, recipe) to (fit, member) indices.
    """

    def __init__(
        self, dataset: Examples, recipes: Sequence[Recipe], splits: Sequence[Split]
    ):
        self.examples = dataset
        self.recipes = recipes
        self.splits = splits
        self.moments = compute_training_moments(dataset, splits)
        self.fits: list[Fit] = []
        self.places = np.empty((len(splits), len(recipes), 2), dtype=int)
        recipe_groups: _RecipeGroups = defaultdict(lambda: defaultdict(list))
        for index, recipe in enumerate(recipes):
            recipe_groups[recipe.preparation][recipe.classifier.family].append(index)
        for split_no in range(len(splits)):
            self._add_fits(split_no, recipe_groups)
        batches = dataset.in_batches(self._train, len(self.fits))
        models_by_fit = {
            fit_id: models for batch in batches for fit_id, models in batch.items()
        }
        self.results = [models_by_fit[fit_id] for fit_id in range(len(self.fits))]

    def fitted(self, split_no: int, recipe_no: int) -> Fitted:
        """Return the fitted model for the given split and recipe."""
        fit_id, member_index = self.places[split_no, recipe_no]
        return self.results[fit_id][member_index]

    def _add_fits(self, split_no: int, recipe_groups: _RecipeGroups) -> None:
        """Add a fit group for each distinct pair of preprocessing transform and classifier family."""
        unique_fits, moments = {}, self.moments[split_no]
        for preprocessing, families in recipe_groups.items():
            transform = preprocessing.fit(self.examples.features, moments).affine
            for family, indices in families.items():
                dedup_key = family, *[array.tobytes() for array in transform]
                unique_fits.setdefault(dedup_key, (transform, []))[1].extend(indices)
        salt = int(
            np.random.default_rng(self.splits[split_no].salt).integers(
                SALTED_HASH_RANGE
            )
        )
        for transform, indices in unique_fits.values():
            members: dict[Classifier, int] = {}
            for index in indices:
                member_index = members.setdefault(
                    self.recipes[index].classifier, len(members)
                )
                self.places[split_no, index] = len(self.fits), member_index
            self.fits.append(
                Fit(split_no, TrainingSummary(moments, transform, salt), list(members))
            )

    def _train(self, fit_ids: Sequence[int]) -> dict[int, list[Fitted]]:
        """Run the given fits to completion, batching requests of the same type into one job."""
        dataset = self.examples
        fits = {fit_id: self.fits[fit_id] for fit_id in fit_ids}
        handlers = {Draw: dataset.winners, Guess: dataset.guesses, Sum: dataset.totals}
        learners = {
            fit_id: fit.members[0].learn(fit.members, fit.training)
            for fit_id, fit in fits.items()
        }
        responses, results = dict.fromkeys(fits), {}
        while responses:
            requests = defaultdict(dict)
            for fit_id, response in responses.items():
                try:
                    request = learners[fit_id].send(response)
                except StopIteration as stop:
                    results[fit_id] = stop.value
                    continue
                split_and_transform = (
                    self.splits[fits[fit_id].split_no],
                    fits[fit_id].training.prepare,
                )
                measure = partial(
                    _on_training_rows, *split_and_transform, request.measure
                )
                requests[type(request)][fit_id] = request._replace(measure=measure)
            responses = {}
            for request_type, pending in requests.items():
                logger.info(
                    "Answering %d requests for a %s",
                    len(pending),
                    request_type.__name__.lower(),
                )
                responses.update(
                    zip(pending, handlers[request_type](list(pending.values())))
                )
        return results


def _on_training_rows(
    split: Split, prepare: Affine, measure: Callable, block: Block
) -> Any:
    return measure(
        block._replace(x=prepare.apply(block.x)).where(~block.tested_by(split))
    )
