"""Daily pipeline that ingests collector files and updates tables, statistics and predictions."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.errors import ModelMismatchError
from postpulse.maintenance.daily_store import DailyStore
from postpulse.models.logistic import PopularityModel
from postpulse.operators.engagement import materialise_reactions
from postpulse.plans.prediction.training import MODEL_FILE, fit_and_save
from postpulse.sources.deliveries import ProcessedFileLog
from postpulse.sources.tables import Dataset
from postpulse.storage.location import Location
from postpulse.storage.workspace import resolve_output_folder, scratch_scope


@scratch_scope()
def daily_feed_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Incrementally load each day's collector files, compute statistics and score the day's posts.

    The first run initialises `store` from the posts and interactions, and pins a model as
    `model.json`: the one in `model_file` if given, otherwise a newly fitted one. Any other job can
    use `store` as its input directory. Later runs read only new files and produce the same rows as
    a full reload, even with late-arriving files. Returns one row per day.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    dataset.read("feed_lines")
    reactions = None
    if not model_file and not (folder / MODEL_FILE).exists():
        reactions = materialise_reactions(dataset.interactions)
        fit_and_save(dataset.posts, reactions, folder)
    model = _load_pinned_model(folder, model_file)
    store = DailyStore(folder / "store")
    store.start_from(dataset.posts, dataset.interactions, reactions)
    for (lines,) in ProcessedFileLog(folder).new_rows(dataset, "feed_lines"):
        store.receive(lines)
    store.apply_days(model)
    return store.report()


def _load_pinned_model(folder: Location, model_file: str | None) -> PopularityModel:
    """Load the model pinned on the first run, so that all stored predictions use the same model."""
    pinned_file = folder / MODEL_FILE
    requested_model = (
        PopularityModel.load(Location(folder.spark, model_file)) if model_file else None
    )
    if requested_model and not pinned_file.exists():
        requested_model.save(pinned_file)
    pinned_model = PopularityModel.load(pinned_file)
    if requested_model and requested_model != pinned_model:
        raise ModelMismatchError(
            f"the stored predictions come from another model, {pinned_file.path}"
        )
    return pinned_model
