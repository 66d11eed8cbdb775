"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuelens.operators.dashboard import normalize_frame
from queuelens.operators.staging import STAGING_COLUMNS, stage_rows
from queuelens.operators.warehouse import case_type_conflicts, denormalize
from queuelens.session import materialize
from queuelens.sources.tables import WIDE_TABLES, case_uploads, read_table


def wide_frame(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The published fact joined back to its dimensions."""
    return denormalize(*[read_table(spark, root, name) for name in WIDE_TABLES], extra)


def dashboard_frame(spark: SparkSession, root: str) -> DataFrame:
    """The wide frame after the dashboard's clean-up."""
    return normalize_frame(wide_frame(spark, root))


def staged_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every upload row typed and validated."""
    return stage_rows(case_uploads(spark, root))


def staging_from_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The staging batch of a load: accepted rows minus conflicting cases.

    Several dimensions and the fact read the batch, so the typed rows are written once to the
    shared checkpoint folder, and with them the few ids that the batch leaves out.
    """
    staged = materialize(staged_uploads(spark, root).select("accepted", *STAGING_COLUMNS), "staged")
    conflicts = materialize(case_type_conflicts(staged).select("id_tramite"), "conflict-ids")
    return staged.where("accepted").drop("accepted").join(conflicts, "id_tramite", "left_anti")
