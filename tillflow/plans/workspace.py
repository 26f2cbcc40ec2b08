"""Output folder and warehouse setup for jobs that write data."""

import logging

from pyspark.sql import SparkSession

from tillflow.sources.storage import generate_temp_path
from tillflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new temporary path in the shared work folder."""
    folder = output or generate_temp_path(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def create_warehouse_copy(spark: SparkSession, data_dir: str, folder: str) -> Warehouse:
    """Copy the stored tables in ``data_dir`` to a new warehouse under ``folder`` and return it."""
    return Warehouse(spark, data_dir).copy_to(f"{folder}/warehouse")
