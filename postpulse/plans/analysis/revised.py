"""Impact of post edits and deletions on the analysis findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.models.logistic import TERM_COLUMNS
from postpulse.operators.relational import union_all
from postpulse.plans.analysis.full_run import run_analysis, publish_run, build_run_name
from postpulse.plans.loading.upkeep import merge_post_revisions
from postpulse.plans.prediction.training import Trained
from postpulse.session import map_concurrently
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import resolve_output_folder


def analysis_on_revised_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis on the original and revised posts, and compare the findings.

    Maintains `current_posts` and writes each version under `runs`, as `full_analysis_run` does.
    After new revisions, only the revised version is recomputed. Once both runs complete, writes
    and returns `comparison` and commits the revised run to `_published`.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    run_names = {
        "collected": build_run_name(dataset, "posts", "interactions"),
        "revised": build_run_name(dataset, "posts", "interactions", "post_revisions"),
    }
    revised = merge_post_revisions(spark, data_dir, folder.path).select(
        *dataset.posts.columns
    )
    posts_by_version = {"collected": dataset.posts, "revised": revised}

    def analyse_version(version: str) -> tuple[DataFrame, Trained]:
        run = folder / run_names[version]
        run_findings = run_analysis(
            posts_by_version[version], dataset.interactions, run
        )
        return run_findings, Trained.on(spark, data_dir, (run / "prediction").path)

    findings, models = zip(*map_concurrently(spark, analyse_version, run_names))
    change_counts = _count_prediction_changes(*models)
    version_dfs = [
        run_findings.select(
            F.lit(version).alias("version"),
            "*",
            F.lit(trained.model.label_threshold).alias("threshold"),
            *[
                F.lit(trained.model.terms[term]).alias(name)
                for term, name in TERM_COLUMNS.items()
            ],
            *[
                F.lit(count if version == "revised" else 0).cast("bigint").alias(name)
                for name, count in change_counts.items()
            ],
        )
        for version, run_findings, trained in zip(run_names, findings, models)
    ]
    comparison = (folder / "comparison").write_table(union_all(version_dfs))
    publish_run(folder, run_names["revised"])
    return comparison


def _count_prediction_changes(before: Trained, after: Trained) -> dict[str, int]:
    """Count added posts, removed posts and posts whose predicted class changed."""
    old_predictions, new_predictions = (
        trained.model.score(trained.examples).select(
            "post_id", F.col("prediction").alias(name)
        )
        for name, trained in (("old", before), ("new", after))
    )
    counts = old_predictions.join(new_predictions, "post_id", "full").selectExpr(
        "count_if(old IS NULL) AS n_added",
        "count_if(new IS NULL) AS n_removed",
        "count_if(old != new) AS n_prediction_changed",
    )
    return counts.first().asDict()
