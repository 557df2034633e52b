"""The fitted model type, with training and scoring entry points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models.examples import Examples
from tallymill.models.forest import Forest, fit_forest
from tallymill.models.learning import Recipe, BatchTrainer
from tallymill.models.margin import MarginClassifier
from tallymill.models.moments import compute_training_moments
from tallymill.models.preparation import FeatureMap, Preparation
from tallymill.models.rules import CenterRule, ForestScorer, KernelRule, LinearRule
from tallymill.operators.features import require_columns
from tallymill.operators.splits import NO_TEST_ROWS
from tallymill.session import ship_package


@dataclass(frozen=True)
class Model:
    """A recipe with its fitted stages and, for a margin model, the final objective value."""

    recipe: Recipe
    feature_map: FeatureMap
    rule: LinearRule | KernelRule | CenterRule | ForestScorer
    objective: float | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input column names."""
        return self.feature_map.scaling.features

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted``, plus ``probability`` for logistic models and forests.

        Rows are scored independently, so ``df`` may be a streaming DataFrame.
        """
        require_columns(df, self.features)
        ship_package(df.sparkSession)
        scored_df = df.withColumn(
            "score", self.rule.score(self.feature_map.affine, self.features)
        )
        classifier = self.recipe.classifier
        if isinstance(classifier, Forest):
            scored_df = scored_df.withColumn("probability", F.col("score") + 0.5)
        elif isinstance(classifier, MarginClassifier) and classifier.loss == "logistic":
            scored_df = scored_df.withColumn(
                "probability", 1 / (1 + F.exp(-F.col("score")))
            )
        return scored_df.withColumn("predicted", F.col("score") > 0)


def fit_models(dataset: Examples, recipes: Sequence[Recipe]) -> list[Model]:
    """Fit each recipe on the full dataset."""
    iterative_recipes = [
        recipe for recipe in recipes if not isinstance(recipe.classifier, Forest)
    ]
    trainer = BatchTrainer(dataset, iterative_recipes, [NO_TEST_ROWS])

    def build_model(recipe: Recipe) -> Model:
        feature_map = recipe.preparation.fit(dataset.features, trainer.moments[0])
        if recipe not in iterative_recipes:
            return Model(
                recipe, feature_map, fit_forest(dataset, feature_map, recipe.classifier)
            )
        return Model(
            recipe, feature_map, *trainer.fitted(0, iterative_recipes.index(recipe))
        )

    return list(map(build_model, recipes))


def fit_model(
    df: DataFrame, key: str, label: str, features: Sequence[str], recipe: Recipe
) -> Model:
    """Fit one recipe on all rows of ``df``."""
    return fit_models(Examples(df, key, label, features), [recipe])[0]


def fit_feature_map(
    df: DataFrame, key: str, label: str, features: Sequence[str], config: Preparation
) -> FeatureMap:
    """Fit only the preprocessing stages on all rows of ``df``."""
    (moments,) = compute_training_moments(
        Examples(df, key, label, features, stored=False), [NO_TEST_ROWS]
    )
    return config.fit(features, moments)
