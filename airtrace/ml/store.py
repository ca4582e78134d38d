"""Persist fitted models in a catalog. Models are small, so each is stored as JSON in one row."""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from airtrace.schemas import STRING, TIMESTAMP, struct
from airtrace.sources.catalog import Catalog
from airtrace.sources.loads import Load
from airtrace.sources.tables import Table

log = logging.getLogger(__name__)

Model = TypeVar("Model")
QualityMetrics = Mapping[str, float | None]


def model_table(name: str) -> Table:
    """Return the table for the named model. Each training run writes a new table version."""
    return Table(
        f"models.{name}", struct(parameters=STRING, quality=STRING, fitted_ts=TIMESTAMP)
    )


def has_model(catalog: Catalog, name: str) -> bool:
    Load(catalog, f"save_{name}").publish_sealed()
    return catalog.exists(model_table(name))


def save_model(
    catalog: Catalog,
    name: str,
    model: object,
    metrics: QualityMetrics | None = None,
    lookup_tables: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Save a dataclass model with its evaluation metrics and any lookup tables it needs."""
    model_df = catalog.spark.range(1, numPartitions=1).select(
        lit(json.dumps(asdict(model))).alias("parameters"),
        lit(json.dumps(metrics or {})).alias("quality"),
        current_timestamp().alias("fitted_ts"),
    )
    with Load(catalog, f"save_{name}") as load:
        for table, df in {model_table(name): model_df, **(lookup_tables or {})}.items():
            load.overwrite(table, df)
    log.info(
        "Saved the model %s; held-out quality: %s", name, metrics or "not measured"
    )


def load_model(catalog: Catalog, name: str, model_class: type[Model]) -> Model:
    """Load the latest version of the named model."""
    return model_class(**json.loads(catalog.read(model_table(name)).first().parameters))


def load_quality_metrics(catalog: Catalog, name: str) -> QualityMetrics:
    """Load the evaluation metrics for the latest version of the named model."""
    return json.loads(catalog.read(model_table(name)).first().quality)
