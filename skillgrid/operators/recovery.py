"""What loads lose, and how to get it back.

Two rules of a load cost values. A file with one broken row is rejected whole,
so its good rows are lost. And files apply as they arrive, so one that was saved
early but sent late overwrites newer values. Both questions compare two states
of a stored table. Both states come from the same pass over the checked rows,
as two conditional `max_by` aggregates per key, and only then meet the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.operators.upsert import file_checks
from skillgrid.schemas import EntitySpec

#: Rows in the order they arrived, and in the order their files were saved.
ARRIVAL = ("received_at", "source_file", "sheet_row")
SAVED = ("file_modified_at", *ARRIVAL)


def order_by(columns: tuple[str, ...]) -> Column:
    """An ordering value to pass to `max_by` and `apply_drops`."""
    return F.struct(*columns)


def _with_gate(checked: DataFrame) -> DataFrame:
    """Checked rows with `accepted`: whether their whole file keeps all rules."""
    gate = file_checks(checked).select("source_file", (F.col("n_violations") == 0).alias("accepted"))
    return checked.join(gate, "source_file")


def salvageable(stored: DataFrame, checked: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys that would be stored differently if only broken rows were left out, not whole files.

    `checked` comes from `checked_rows`. Returns entity, business_key, change
    (INSERTED or UPDATED) and the source_file and sheet_row that supply the
    salvaged values.
    """
    values = F.struct(*spec.value_columns)
    per_key = _with_gate(checked).where(F.col("n_violations") == 0).groupBy(F.col(spec.key).alias("business_key")).agg(
        F.max_by(values, F.when(F.col("accepted"), order_by(ARRIVAL))).alias("gated"),
        F.max_by(F.struct("source_file", "sheet_row", values.alias("v")), order_by(ARRIVAL)).alias("salvaged"))
    before = stored.select(F.col(spec.key).alias("business_key"), values.alias("stored"))
    both = per_key.join(before, "business_key", "left").withColumn("gated", F.coalesce("gated", "stored"))
    return both.where(~F.col("gated").eqNullSafe(F.col("salvaged.v"))).select(
        F.lit(spec.name).alias("entity"), "business_key",
        F.when(F.col("gated").isNull(), "INSERTED").otherwise("UPDATED").alias("change"),
        "salvaged.source_file", "salvaged.sheet_row")


def overwritten(checked: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys whose newest saved values were overwritten by a file that was saved earlier but arrived later.

    `checked` comes from `checked_rows` and keeps file_modified_at. Returns
    entity, business_key, the stale_file that supplies today's values and the
    newest_file that holds the newest ones.
    """
    row = F.struct("source_file", F.struct(*spec.value_columns).alias("v"))
    per_key = _with_gate(checked).where("accepted").groupBy(F.col(spec.key).alias("business_key")).agg(
        F.max_by(row, order_by(ARRIVAL)).alias("today"), F.max_by(row, order_by(SAVED)).alias("newest"))
    return per_key.where(~F.col("today.v").eqNullSafe(F.col("newest.v"))).select(
        F.lit(spec.name).alias("entity"), "business_key",
        F.col("today.source_file").alias("stale_file"), F.col("newest.source_file").alias("newest_file"))
