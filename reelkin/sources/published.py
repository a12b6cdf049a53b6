"""SQL views, exports and imports for the three serving tables that applications read from a store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelkin.operators.similarity import ITEM_PREFIX
from reelkin.sources.models import MOVIE_MEANS_SCHEMA, Model, ModelStore
from reelkin.sources.outside import ConnectorStore
from reelkin.sources.store import Table
from reelkin.sources.tables import WATCH_STATE_SCHEMA
from reelkin.sources.users import UserStore

TABLES = ("movies", "similar", "recommend")


def read_published_tables(spark: SparkSession, store_path: str) -> dict[str, DataFrame]:
    """Return snapshots of the latest model's ``movies`` and ``similar`` tables and the current ``recommend`` table."""
    model = ModelStore(spark, store_path).current()
    return dict(
        zip(TABLES, (model.movies, model.similar, UserStore(spark, store_path).read()))
    )


def register_views(spark: SparkSession, store_path: str) -> None:
    """Register the tables as temporary views of the same names. Call again to pick up later changes."""
    for name, df in read_published_tables(spark, store_path).items():
        df.createOrReplaceTempView(name)


def export_table(
    spark: SparkSession,
    store_path: str,
    table: str,
    data_source: str,
    options: Mapping[str, str],
    mode: str = "error",
) -> None:
    """Export a table to any Spark data source, such as ``json`` or a document store's connector.

    Fails if the target exists, unless ``mode`` is ``append`` or ``overwrite``. A connector overwrites its table.
    Files are never deleted: under a ``path``, each overwrite adds a numbered directory, and the highest is current.
    """
    df = read_published_tables(spark, store_path)[table]
    if mode in ("error", "append"):
        df.write.format(data_source).options(**options).mode(mode).save()
    elif mode != "overwrite":
        raise ValueError(f"the mode is error, append or overwrite, got {mode!r}")
    elif options.keys() == {"path"}:
        Table(spark, options["path"], file_format=data_source).overwrite(df)
    else:
        ConnectorStore(data_source, options).replace(table, df)


def import_model(
    movies: DataFrame, similar: DataFrame, store_path: str, name: str | None = None
) -> Model:
    """Publish an externally trained model. Extra columns, such as a document id, are dropped."""
    item_exprs = [
        _build_item_expr(similar, column)
        for column in similar.columns
        if column.startswith(ITEM_PREFIX)
    ]
    if not item_exprs:
        raise ValueError(
            f"the table similar needs columns {ITEM_PREFIX}1 and so on, got {similar.columns}"
        )
    similar = similar.selectExpr("bigint(popular_id) AS popular_id", *item_exprs)
    return ModelStore(movies.sparkSession, store_path).publish(
        _cast_to_schema(movies, MOVIE_MEANS_SCHEMA), similar, name
    )


def import_state(state: DataFrame, store_path: str) -> None:
    """Overwrite the ``recommend`` table with state from an external system, one row per user."""
    UserStore(state.sparkSession, store_path).overwrite(
        _cast_to_schema(state, WATCH_STATE_SCHEMA), "import"
    )


def _build_item_expr(similar: DataFrame, column: str) -> str:
    """Build a SQL expression that casts an item struct to ``(movie_id, jaccard)``.

    Fields are matched by name if ``movie_id`` is present; otherwise the two fields are matched by position.
    """
    fields = similar.schema[column].dataType.names
    movie_field, score_field = (
        ("movie_id", "jaccard") if "movie_id" in fields else fields
    )
    struct_expr = f"struct(bigint({column}.`{movie_field}`) AS movie_id, double({column}.`{score_field}`) AS jaccard)"
    return f"if({column} IS NULL, NULL, {struct_expr}) AS {column}"


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *(col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema))
    )
