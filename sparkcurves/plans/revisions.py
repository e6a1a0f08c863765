"""Incrementally apply revisions to the cars table and refresh the per-maker models.

Each row records the last revision applied to it, and withdrawn cars are kept as tombstones. Merges
are therefore idempotent: duplicate and stale, out-of-order revisions are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.functions.numeric import finite_or_null
from sparkcurves.operators.joins import join_null_safe, lookup
from sparkcurves.operators.observations import to_observations
from sparkcurves.operators.quadratic import fit_quadratics
from sparkcurves.sources.keyed_table import KeyedTable
from sparkcurves.sources.tables import read_table
from sparkcurves.workspace import materialize, resolve_output_folder


def _to_storage_schema(df: DataFrame) -> DataFrame:
    measurement_cols = [
        finite_or_null(name).alias(name) for name in ("horsepower", "mpg")
    ]
    return df.select(
        "car_id", "maker", *measurement_cols, "revision_id", "revised_at", "withdrawn"
    )


def _get_or_create_cars_table(
    spark: SparkSession, data_dir: str, folder: str
) -> KeyedTable:
    """Return the observations table in ``folder``, loading it from ``cars`` on the first run."""
    table = KeyedTable(spark, f"{folder}/observations", ["car_id"])
    if not table.exists():
        defaults = {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_at": F.lit(None).cast("timestamp_ntz"),
            "withdrawn": F.lit(False),
        }
        table.upsert(
            _to_storage_schema(
                read_table(spark, data_dir, "cars").withColumns(defaults)
            )
        )
    return table


def _get_pending_changes(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each car's latest revision, unless ``target`` already has it or a newer one."""
    version = F.struct("revised_at", "revision_id")
    latest = revisions.groupBy("car_id").agg(
        F.max_by(F.struct("*"), version).alias("latest")
    )
    changes = _to_storage_schema(latest.select("latest.*"))
    applied = target.filter("revision_id IS NOT NULL").select(
        "car_id", version.alias("held")
    )
    return materialize(
        join_null_safe(changes, applied, ["car_id"], "anti", F.col("held") >= version)
    )


def _fit_maker_models(cars: DataFrame) -> DataFrame:
    valid_df = to_observations(
        cars.filter("NOT withdrawn"), "car_id", "horsepower", "mpg", ["maker"]
    )
    return fit_quadratics(valid_df, ["maker"]).selectExpr(
        "maker", "n AS n_cars", "c0", "c1", "c2"
    )


def merge_car_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and soft deletes into the cars table, upserting only changed rows."""
    cars = _get_or_create_cars_table(
        spark, data_dir, resolve_output_folder(spark, output_dir, "merge_car_revisions")
    )
    changes = _get_pending_changes(
        cars.read(), read_table(spark, data_dir, "car_revisions")
    )
    if not changes.isEmpty():
        cars.upsert(changes)
    return cars.read().filter("NOT withdrawn").drop("revised_at", "withdrawn")


def refresh_maker_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the revisions and refit the saved quadratics for the affected makers only.

    Models are written before cars, so a run that fails between the two writes is safe to retry.
    """
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'refresh_maker_models')}/makers"
    )
    cars = _get_or_create_cars_table(spark, data_dir, folder)
    models = KeyedTable(spark, f"{folder}/models", ["maker"])
    current_cars = cars.read()
    if not models.exists():
        models.upsert(_fit_maker_models(current_cars))
    changes = _get_pending_changes(
        current_cars, read_table(spark, data_dir, "car_revisions")
    )
    if not changes.isEmpty():
        old_and_new = current_cars.join(changes, "car_id", "semi").unionByName(changes)
        affected_makers = materialize(
            old_and_new.filter("NOT withdrawn").select("maker").distinct()
        )
        merged_cars = current_cars.join(changes, "car_id", "anti").unionByName(changes)
        affected_cars = lookup(
            merged_cars, affected_makers, ["maker"], "semi", traffic=current_cars
        )
        refits = materialize(_fit_maker_models(affected_cars))
        models.upsert(
            refits, deleted=join_null_safe(affected_makers, refits, ["maker"], "anti")
        )
        cars.upsert(changes)
    return models.read()
