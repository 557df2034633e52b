"""Schema and derived columns for passenger lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.categories import cut, look_up
from tallymill.operators.profiles import normalize_missing

# Column name to file header mapping for passenger lists.
HEADERS = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "cabin": "Cabin",
    "embarked": "Embarked",
}
SCHEMA = """
    passenger_id long, survived int, pclass int, full_name string, sex string,
    age double, sibsp int, parch int, cabin string, embarked string
"""
# Exclusive bound: age 16 is not labelled "child", but still falls in the first age group.
CHILD_AGE_THRESHOLD = 16
AGE_GROUP_EDGES = (0, 16, 40, 90)
AGE_GROUPS = ("Children", "Adults", "Seniors")
DECKS = tuple("ABCDEFG")
PORTS = ("C", "Q", "S")
CLASSES = (1, 2, 3)


def with_derived_columns(passengers: DataFrame) -> DataFrame:
    """Normalize missing values to null and add ``person, company, survivor, deck, age_group``."""
    num_relatives = F.col("sibsp").cast("long") + F.col("parch")
    return normalize_missing(passengers).withColumns(
        {
            "person": F.when(F.col("age") < CHILD_AGE_THRESHOLD, "child").otherwise(
                F.col("sex")
            ),
            "company": F.when(num_relatives > 0, "With Family").when(
                num_relatives == 0, "Alone"
            ),
            "survivor": look_up("survived", {0: "no", 1: "yes"}),
            "deck": F.substring("cabin", 1, 1),
            "age_group": cut("age", AGE_GROUP_EDGES, AGE_GROUPS),
        }
    )
