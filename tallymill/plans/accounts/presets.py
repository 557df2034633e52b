"""Model presets and hyperparameter grids for classifying persons of interest."""

from dataclasses import replace

from tallymill.models.clusters import TwoMeans
from tallymill.models.forest import Forest
from tallymill.models.importances import RankingTrees
from tallymill.models.learning import Recipe
from tallymill.models.margin import MarginClassifier
from tallymill.models.preparation import Preparation

# Features used by the final model.
FINAL_FEATURES = (
    "exercised_stock_options",
    "total_stock_value",
    "bonus",
    "salary",
    "deferred_income",
    "long_term_incentive",
    "restricted_stock",
    "total_payments",
    "shared_receipt_with_poi",
    "loan_advances",
)

# The four candidate models. The first is the final model.
FINAL_MODEL = Recipe(
    Preparation("standard", k=10), MarginClassifier("logistic", c=1e-8)
)
TWO_MEANS = Recipe(Preparation(k=10), TwoMeans())
KERNEL_SVM = Recipe(
    Preparation(k=10),
    MarginClassifier("hinge", c=1000, positive_weight="auto", gamma=1e-4),
)
RANDOM_FOREST = Recipe(Preparation(k=10), Forest(trees=10, depth=5))
CANDIDATES = {
    "logistic_regression": FINAL_MODEL,
    "k_means": TWO_MEANS,
    "kernel_svm": KERNEL_SVM,
    "random_forest": RANDOM_FOREST,
}

# Tree ensembles for feature importance ranking. Nodes with fewer than ten rows are not split.
RANKING_TREES = RankingTrees(trees=2000, feature_share=0.1, min_leaf=2, min_split=10)
FEATURE_SELECTION_TREES = replace(RANKING_TREES, trees=500)

# PCA-based classifiers with tuned hyperparameters.
PCA_LOGISTIC = Recipe(
    Preparation(k=17, components=0.5),
    MarginClassifier("logistic", c=1e-3, positive_weight="auto"),
)
PCA_LINEAR_SVM = Recipe(
    Preparation(k=17, components=0.5, whiten=True),
    MarginClassifier("squared_hinge", c=1e-5, positive_weight="auto"),
)
PCA_KERNEL_SVM = Recipe(
    Preparation(k=17, components=0.5, whiten=True),
    MarginClassifier("hinge", c=1, positive_weight="auto", gamma="auto"),
)
ALL_FEATURES_KERNEL_SVM = PCA_KERNEL_SVM.with_parameters(k=None)

# Grid search values. Every fit runs to convergence, so the tolerance is not tuned.
LOGISTIC_GRID = {
    "k": (7, 9, 12, 17, 19),
    "components": (1, 2, 3),
    "whiten": (True, False),
    "c": (1e-7, 1e-5, 1e-2, 1e-1, 1, 10),
    "positive_weight": (8, 10, 12),
}
LINEAR_SVM_GRID = {
    "k": (9, 12, 15, 17, 20),
    "components": (1, 2, 3, 4, 5, 0.25, 0.5, 0.75, 0.9),
    "whiten": (True, False),
    "c": (1e-15, 1e-5, 1e-2, 1e-1, 1, 10, 100),
    "positive_weight": (8, 10, 12, 15, 20),
}
ALL_FEATURES_KERNEL_SVM_GRID = {
    "components": (1, 2, 3, 4, 5, 0.25, 0.4, 0.5, 0.6, 0.75, 0.9, "mle"),
    "whiten": (True, False),
    "c": (1e-5, 1e-2, 1e-1, 1, 10, 100),
    "positive_weight": (1, 8, 10, 12, 15, 20, "auto"),
}
KERNEL_SVM_GRID = ALL_FEATURES_KERNEL_SVM_GRID | {
    "k": (9, 15, 17, 21),
    "positive_weight": (1, 4, 8, 10, 12, 15, "auto"),
}
# Reduced grid for the kernel SVM with a fixed gamma and no feature selection.
FIXED_GAMMA_KERNEL_SVM_GRID = {
    "components": (0.25, 0.5),
    "gamma": (0.1,),
    "positive_weight": (3, 4, 7, 11, "auto"),
}
