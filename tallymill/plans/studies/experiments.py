"""Analyses of two experiments: chopstick length and the Stroop effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import finite, named
from tallymill.operators.inference import block_anova, paired_t_test
from tallymill.operators.quantiles import (
    find_box_plot_outliers,
    compute_box_plot_stats,
    compute_center_and_spread,
)
from tallymill.operators.ranking import with_row_number
from tallymill.operators.reshaping import unpivot_finite_values
from tallymill.session import cached, materialize, new_scratch_path
from tallymill.sources import releases
from tallymill.sources.delimited import (
    read_delimited,
    read_string_columns,
    write_delimited,
    write_delimited_tables,
)
from tallymill.sources.tables import read_table

# Column name to file header mappings for the two input files.
PINCH_HEADERS = {
    "chopstick_length": "Chopstick.Length",
    "food_pinching_efficiency": "Food.Pinching.Efficiency",
}
REACTION_HEADERS = {"congruent": "Congruent", "incongruent": "Incongruent"}
CONDITIONS = tuple(REACTION_HEADERS)
SUMMARY_STATS = ("mean", "median", "sd")
# Treatment levels: the lengths in millimetres that every subject is expected to test.
CHOPSTICK_LENGTHS = range(180, 331, 30)


def run_pinch_study(
    spark: SparkSession, trial_file: str, output_folder: str
) -> DataFrame:
    """Publish the mean pinching efficiency per chopstick length and flag the best length."""
    schema = "chopstick_length int, food_pinching_efficiency double"
    efficiency = finite("food_pinching_efficiency")
    length = F.col("chopstick_length")
    mean = F.col("mean_efficiency")
    length_stats = materialize(
        read_delimited(
            spark, trial_file, schema, headers=PINCH_HEADERS, line_breaks=False
        )
        .groupBy(length)
        .agg(
            F.count(efficiency).alias("trials"),
            F.avg(efficiency).alias("mean_efficiency"),
        )
    )
    overall_mean = length_stats.agg(
        F.try_divide(F.sum(mean * F.col("trials")), F.sum("trials"))
    )
    best_length = length_stats.dropna().agg(F.min_by(length, F.struct(-mean, length)))
    means = length_stats.where(length.isNotNull()).withColumns(
        {
            "overall_mean": overall_mean.scalar(),
            "is_best": length.eqNullSafe(best_length.scalar()),
        }
    )
    with releases.publishing(spark, output_folder) as release_dir:
        write_delimited(means.orderBy(length), f"{release_dir}/means")
    return means


def run_reaction_study(
    spark: SparkSession, session_file: str, output_folder: str, alpha: float = 0.1
) -> DataFrame:
    """Summarize congruent and incongruent reaction times and compare them with a paired t-test.

    Publishes the summary, the per-session differences and a single-row result, which is returned.
    Extra input columns, such as a session ID, are passed through to the differences table.
    """
    raw_df = read_string_columns(spark, session_file, line_breaks=False)
    times = [
        F.col(REACTION_HEADERS[name]).try_cast("double").alias(name)
        for name in CONDITIONS
    ]
    passthrough_cols = map(named, raw_df.drop(*REACTION_HEADERS.values()).columns)
    with cached(raw_df.select(*passthrough_cols, *times)) as sessions:
        summary = materialize(compute_center_and_spread(sessions, CONDITIONS))
        pivoted_stats = F.struct(
            *[
                F.max(F.when(F.col("column_name") == name, F.col(stat))).alias(
                    f"{name}_{stat}"
                )
                for name in CONDITIONS
                for stat in SUMMARY_STATS
            ]
        )
        t_test = paired_t_test(sessions, *CONDITIONS, alpha)
        t_test_with_summary = t_test.withColumn(
            "summary", summary.agg(pivoted_stats).scalar()
        )
        result = materialize(t_test_with_summary.select("summary.*", *t_test.columns))
        outputs = {
            "summary": summary.withColumns(
                {name: F.round(name, 2) for name in SUMMARY_STATS}
            ),
            "differences": _with_difference(sessions),
            "result": result,
        }
        with releases.publishing(spark, output_folder) as release_dir:
            write_delimited_tables(spark, outputs, release_dir)
    return result


def pinch_length_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean efficiency per chopstick length, with the best length flagged."""
    scratch_dir = new_scratch_path(spark, "pinch-study")
    trials = read_table(spark, data_dir, "pinch_trials")
    write_delimited(trials, f"{scratch_dir}/trials", headers=PINCH_HEADERS)
    return run_pinch_study(spark, f"{scratch_dir}/trials", f"{scratch_dir}/report")


def pinch_length_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a block ANOVA of efficiency by length for subjects who tested all six lengths."""
    design = (
        "subject_id",
        "chopstick_length",
        "food_pinching_efficiency",
        CHOPSTICK_LENGTHS,
    )
    return block_anova(
        read_table(spark, data_dir, "pinch_trials"), *design
    ).withColumnsRenamed(
        {
            "blocks": "subjects",
            "incomplete_blocks": "incomplete_subjects",
            "ss_treatment": "ss_length",
            "ss_block": "ss_subject",
        }
    )


def reaction_time_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per condition and a two-tailed paired t-test at alpha 0.1."""
    scratch_dir = new_scratch_path(spark, "reaction-study")
    sessions = read_table(spark, data_dir, "reaction_times")
    write_delimited(sessions, f"{scratch_dir}/sessions", headers=REACTION_HEADERS)
    return run_reaction_study(spark, f"{scratch_dir}/sessions", f"{scratch_dir}/report")


def reaction_participant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time difference and a 1-based participant ID in recording order."""
    sessions = _with_difference(read_table(spark, data_dir, "reaction_times")).drop(
        *CONDITIONS
    )
    numbered_df = with_row_number(
        sessions, ["recorded_at", "session_id"], "participant_id"
    )
    return numbered_df.select("session_id", "participant_id", "difference")


def reaction_time_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of reaction time for each condition."""
    stats = compute_box_plot_stats(
        _read_reaction_times(spark, data_dir), ["condition"], "seconds"
    )
    return stats.drop("fence_low", "fence_high")


def reaction_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that are box plot outliers in either condition."""
    return find_box_plot_outliers(
        _read_reaction_times(spark, data_dir), ["condition"], "seconds"
    )


def _read_reaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    times = unpivot_finite_values(
        read_table(spark, data_dir, "reaction_times"), CONDITIONS, ["session_id"]
    )
    return times.select(
        F.col("column_name").alias("condition"),
        "session_id",
        F.col("value").alias("seconds"),
    )


def _with_difference(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "difference", finite("incongruent") - finite("congruent")
    )
