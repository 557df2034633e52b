"""End-to-end tests of the study jobs on small hand-written input files."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallymill.plans.studies import experiments, survival, wine
from tallymill.sources import releases

# Synthetic passenger records.
PASSENGER_LINES = [
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Fare,Cabin,Embarked",
    *[
        f'{n},{n % 2},1,"Doe\n""{n}""",male,{n * 6},0,0,7.5,,S'
        for n in range(12, 0, -1)
    ],
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on input lines and reads each published CSV table."""

    def run_job(job, lines):
        (tmp_path / "input").write_text("\n".join(lines))
        job(spark, f"{tmp_path}/input", f"{tmp_path}/output")
        release_dir = Path(
            urlparse(releases.get_latest_release_path(spark, f"{tmp_path}/output")).path
        )
        tables = {}
        for part_file in sorted(release_dir.glob("*/part-*.csv")):
            with part_file.open(newline="") as csv_file:
                tables.setdefault(part_file.parent.name, []).extend(
                    csv.DictReader(csv_file)
                )
        return tables

    return run_job


def column(rows, name):
    return [row[name] for row in rows]


def test_pinch_study_sorts_means_by_length_and_breaks_ties_by_shortest(run):
    lines = [
        "Food.Pinching.Efficiency,Chopstick.Length",
        "3,300",
        "1,180",
        "2,240",
        "4,240",
    ]
    means = run(experiments.run_pinch_study, lines)["means"]
    assert column(means, "chopstick_length") == ["180", "240", "300"]
    assert column(means, "is_best") == ["false", "true", "false"]


def test_reaction_study_requires_only_the_two_condition_columns(run):
    tables = run(
        experiments.run_reaction_study, ["Congruent,Incongruent", "1,3", "2,5", "4,8"]
    )
    expected_row = {
        "column_name": "congruent",
        "mean": "2.33",
        "median": "2.0",
        "sd": "1.53",
    }
    assert expected_row in tables["summary"]
    assert column(tables["differences"], "difference") == ["2.0", "3.0", "4.0"]
    assert column(tables["result"], "reject_null") == ["true"]


def test_survival_study_previews_first_ten_passengers_and_preserves_multiline_names(
    run,
):
    tables = run(survival.run_survival_study, PASSENGER_LINES)
    assert column(tables["preview"], "full_name") == [
        f'Doe\n"{n}"' for n in range(1, 11)
    ]
    assert column(tables["passengers"], "person").count("child") == 2
    assert set(column(tables["survival_rates"], "population")) == {"all"}


def test_survival_story_tables_are_sorted_by_category(run):
    tables = run(
        survival.run_survival_story,
        [line.replace(",", "\t") for line in PASSENGER_LINES],
    )
    assert tables.keys() == set(survival.CHARTS)
    age_bins = column(tables["age_class"], "category")
    assert age_bins[:3] == ["5-9", "10-14", "15-19"] and age_bins[-1] == "60+"


def test_wine_study_publishes_all_report_tables(run):
    header = ",".join([*map(wine.HEADERS.get, wine.MEASUREMENTS), "quality"])
    lines = [
        ",".join([str(value)] * 11 + [quality]) for value, quality in enumerate("3556")
    ]
    tables = run(wine.run_wine_study, [header, *lines])
    assert {name: len(rows) for name, rows in tables.items()} == {
        "quality_groups": 2,
        "quality_counts": 3,
        "column_summary": 12,
        "correlation_tests": 8,
        "by_quality": 12,
    }
