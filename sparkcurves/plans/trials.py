"""Analysis of the test errors logged by previous studies."""

from pyspark.sql import DataFrame, SparkSession

from sparkcurves.operators import families
from sparkcurves.sources.publishing import publish
from sparkcurves.sources.tables import read_table
from sparkcurves.workspace import resolve_output_folder

STUDY_KEYS = ("study_id",)
REPETITION_KEYS = ("study_id", "rep")


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model for each logged repetition, breaking ties deterministically."""
    return families.best_models(
        read_table(spark, data_dir, "trial_scores"), REPETITION_KEYS
    )


def family_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each logged repetition to one score for each of the three model families."""
    return families.by_family(
        read_table(spark, data_dir, "trial_scores"), REPETITION_KEYS
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each family's test error across repetitions, per study."""
    return families.summarize(family_scores(spark, data_dir), STUDY_KEYS)


def best_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family with the lowest mean test error and the runner-up, per study."""
    return families.leading_families(family_scores(spark, data_dir), STUDY_KEYS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each family's test error, per study."""
    return families.box_figures(family_scores(spark, data_dir), STUDY_KEYS)


def box_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish box plot statistics and outliers for each study, and return the outliers."""
    output_path = resolve_output_folder(spark, output_dir, "box_outliers")
    scores = families.against_quartiles(family_scores(spark, data_dir), STUDY_KEYS)
    publish(families.boxes_of(scores, STUDY_KEYS), f"{output_path}/boxes")
    outliers = scores.filter("side IS NOT NULL").select(
        *STUDY_KEYS, "family", "rep", "mse", "side"
    )
    return publish(outliers, f"{output_path}/outliers")


def paired_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare families on paired splits per study, to separate real differences from noise."""
    return families.paired_differences(family_scores(spark, data_dir), STUDY_KEYS)
