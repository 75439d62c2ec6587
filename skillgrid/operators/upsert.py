"""Applying workbook drops to a stored table by upsert on the business key.

Semantics of a load:

* every drop file is one batch; batches apply in order of arrival
  (received_at, then file name);
* a batch with any rule violation is rejected whole, even when the bad row
  is superseded by a later row of the same file;
* within a batch the row with the highest sheet_row supplies a key's values;
* a known key gets every business column overwritten, nulls included, and
  keeps its id and audit times; an unknown key is inserted with
  created_at = updated_at = the batch's arrival (UTC wall clock) and an id
  greater than any id stored before the run, increasing in order of first
  insertion; nothing is ever deleted.

Because every application overwrites all business columns, the final state
of a key is simply the last accepted row in drop order. The whole sequence
of batches therefore collapses into one grouped `max_by` per key (a partial
aggregate, so a key repeated across many files is combined map-side) and
one full outer join with the stored table: no sequential loop, no per-file
job. Questions about the intermediate states (history, change counts) use
one window per key over that key's per-file winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.time import utc_wall_clock
from skillgrid.locations import ensure_checkpoint_dir
from skillgrid.operators.records import checked_rows
from skillgrid.schemas import EntitySpec

FILE_ORDER = ("received_at", "source_file")


def file_checks(checked: DataFrame) -> DataFrame:
    """Per drop file: arrival, sheet-row slots and violation count, in one aggregate."""
    return checked.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.max("sheet_row").alias("slots"),
        F.sum("n_violations").alias("n_violations"))


def accepted_rows(records: DataFrame, spec: EntitySpec, checked: DataFrame | None = None,
                  files: DataFrame | None = None) -> DataFrame:
    """Conformed rows of the drop files that have no violation at all.

    Violations are counted per file with a grouped aggregate; the list of
    rejected files is at most one row per file, which adaptive execution
    broadcasts when it is small.
    """
    checked = checked if checked is not None else checked_rows(records, spec)
    files = files if files is not None else file_checks(checked)
    rejected = files.where(F.col("n_violations") > 0).select("source_file")
    return (checked.join(rejected, "source_file", "left_anti")
            .select("source_file", "sheet_row", "received_at", *spec.columns))


def _order() -> Column:
    return F.struct(F.col("received_at"), F.col("source_file"), F.col("sheet_row"))


def file_offsets(files: DataFrame) -> DataFrame:
    """Per accepted file, the number of sheet-row slots taken by earlier accepted files.

    Computed in two levels so that no window holds every file: within each
    arrival day a window over that day's files (days run in parallel), plus
    the slots of all earlier days from a running sum over one row per day.
    """
    day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).alias("day")
    ok = files.where(F.col("n_violations") == 0).select("source_file", "received_at", "slots", day)
    earlier_today = Window.partitionBy("day").orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    within = ok.select("source_file", "day",
                       F.coalesce(F.sum("slots").over(earlier_today), F.lit(0)).alias("within_day"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = ok.groupBy("day").agg(F.sum("slots").alias("day_slots")).select(
        "day", F.coalesce(F.sum("day_slots").over(earlier_days), F.lit(0)).alias("before_day"))
    return within.join(per_day, "day").select(
        F.col("source_file").alias("offset_file"), (F.col("before_day") + F.col("within_day")).alias("offset"))


def winners(accepted: DataFrame, spec: EntitySpec, order: Column | None = None) -> DataFrame:
    """Per key: the values of its last accepted row and its first accepted row.

    The last row is the last in drop order, or in `order` if given. When the
    rows carry their file's id `offset`, the first row keeps it too.
    """
    values = F.struct(*[F.col(c) for c in spec.value_columns])
    first = [F.col("received_at"), F.col("source_file"), F.col("sheet_row")]
    if "offset" in accepted.columns:
        first.append(F.col("offset"))
    return accepted.groupBy(spec.key).agg(
        F.max_by(values, _order() if order is None else order).alias("w"),
        F.min(F.struct(*first)).alias("first"))


def max_stored_id(stored: DataFrame) -> int:
    """Largest stored id, or 0 for an empty table (one scalar to the driver)."""
    value = stored.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def _loaded_parts(stored: DataFrame, records: DataFrame, spec: EntitySpec,
                  checked: DataFrame | None = None, order: Column | None = None) -> DataFrame:
    """Winners of the accepted files, with the id each key gets if it is new.

    The accepted rows are the checked rows joined to the per-file table of
    accepted files, which also carries each file's id offset; rejected
    files have no entry there, so the inner join drops them. That table has
    one row per file and is broadcast when small; otherwise adaptive
    execution splits a hot file on the row side.

    id = (largest stored id) + (sheet-row slots of earlier accepted files)
    + (sheet_row of the key's first row). Distinct first rows get distinct
    ids, increasing in drop order, with gaps, and without a global sort of
    data rows.

    The table of files is read more than once, so it is stored first, at one
    row per file; otherwise each read checks all rows anew. If `checked` is
    persisted, this also fills it before queries that run side by side need it,
    which would each compute the rows they miss.
    """
    checked = checked if checked is not None else checked_rows(records, spec)
    ensure_checkpoint_dir(stored.sparkSession)
    files = file_checks(checked).checkpoint()
    offsets = file_offsets(files).withColumnRenamed("offset_file", "source_file")
    accepted = checked.join(offsets, "source_file", "inner")
    base = max_stored_id(stored)
    return winners(accepted, spec, order).select(
        "*",
        (F.lit(base) + F.col("first.offset") + F.col("first.sheet_row")).cast("bigint").alias("candidate_id"),
        utc_wall_clock(F.col("first.received_at")).alias("first_at"))


def new_keys(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys the accepted drops introduce, with their first row and new id."""
    fresh = _loaded_parts(stored, records, spec).join(stored.select(spec.key), spec.key, "left_anti")
    return fresh.select(
        spec.key, F.col("candidate_id").alias("id"),
        F.col("first.source_file").alias("first_file"),
        F.col("first.sheet_row").alias("first_row"),
        "first_at")


def apply_drops(stored: DataFrame, records: DataFrame, spec: EntitySpec,
                checked: DataFrame | None = None, order: Column | None = None) -> DataFrame:
    """The stored table after applying every drop file in order (see module doc).

    `order` ranks the rows of `checked` that supply a key's values, if that is
    not the order of arrival; ids and audit times follow arrival all the same.

    Pass `checked` (from `checked_rows`, typically persisted) when the same
    run also reports on the drops, so each raw row is parsed once.
    """
    batch = _loaded_parts(stored, records, spec, checked, order).select(
        F.col(spec.key).alias("b_key"), "w", F.col("candidate_id").alias("new_id"), "first_at")
    s = stored.alias("s")
    joined = s.join(batch, F.col(f"s.{spec.key}") == F.col("b_key"), "full")
    known = F.col(f"s.{spec.key}").isNotNull()
    in_batch = F.col("b_key").isNotNull()
    out = []
    for c in spec.stored_columns:
        if c == "id":
            out.append(F.when(known, F.col("s.id")).otherwise(F.col("new_id")).alias("id"))
        elif c == spec.key:
            out.append(F.coalesce(F.col(f"s.{c}"), F.col("b_key")).alias(c))
        elif c in spec.audit_columns:
            out.append(F.when(known, F.col(f"s.{c}")).otherwise(F.col("first_at")).alias(c))
        else:
            out.append(F.when(in_batch, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


# ------------------------------------------------------------ change tracking

def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def applications(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every application of a file's winning row to a key, with the state before it.

    One row per (key, accepted file) plus one row per stored key (the start
    state, `is_stored`). Columns: key, source_file, sheet_row, received_at, is_stored,
    `v` (values after), `prev` (values before, null for an insertion), and
    `created_at` for stored rows.
    """
    accepted = accepted_rows(records, spec)
    values = F.struct(*[F.col(c) for c in spec.value_columns])
    per_file = accepted.groupBy(spec.key, "source_file").agg(
        F.min("received_at").alias("received_at"),
        F.max("sheet_row").alias("sheet_row"),
        F.max_by(values, F.col("sheet_row")).alias("v")).select(
        spec.key, "source_file", "sheet_row", "received_at", F.lit(False).alias("is_stored"), "v",
        F.lit(None).cast("timestamp_ntz").alias("created_at"))
    start = stored.select(
        spec.key, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("int").alias("sheet_row"),
        F.lit(None).cast(per_file.schema["received_at"].dataType).alias("received_at"),
        F.lit(True).alias("is_stored"), values.alias("v"), F.col("created_at"))
    both = start.unionByName(per_file)
    order = Window.partitionBy(spec.key).orderBy(F.desc("is_stored"), *FILE_ORDER)
    return both.withColumn("prev", F.lag("v").over(order)).withColumn("step", F.row_number().over(order))


def _diff_flags(spec: EntitySpec) -> list[tuple[str, Column]]:
    return [(c, ~_same(F.col(f"v.{c}"), F.col(f"prev.{c}"))) for c in spec.value_columns]


def _any_change(spec: EntitySpec) -> Column:
    flags = [f for _, f in _diff_flags(spec)]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def drop_change_counts(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per accepted file: keys it inserted, changed, or left unchanged."""
    apps = applications(stored, records, spec).where(~F.col("is_stored"))
    inserted = F.col("prev").isNull()
    updated = ~inserted & _any_change(spec)
    return apps.groupBy("source_file").agg(
        F.count(F.when(inserted, 1)).alias("inserted"),
        F.count(F.when(updated, 1)).alias("updated"),
        F.count(F.when(~inserted & ~updated, 1)).alias("unchanged"),
    ).select(F.lit(spec.name).alias("entity"), "source_file", "inserted", "updated", "unchanged")


def changed_columns(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per business column: changes over all applications to known keys, and keys changed."""
    apps = applications(stored, records, spec).where(~F.col("is_stored") & F.col("prev").isNotNull())
    flags = _diff_flags(spec)
    per_key = apps.groupBy(spec.key).agg(
        *[F.count(F.when(f, 1)).alias(f"n_{c}") for c, f in flags])
    totals = per_key.agg(
        *[F.sum(f"n_{c}").alias(f"changes_{c}") for c, _ in flags],
        *[F.count(F.when(F.col(f"n_{c}") > 0, 1)).alias(f"keys_{c}") for c, _ in flags])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"changes_{c}"), F.lit(0)).cast("bigint").alias("changes"),
                 F.col(f"keys_{c}").cast("bigint").alias("keys_changed"))
        for c, _ in flags]))
    return totals.select(rows.alias("r")).select(
        F.lit(spec.name).alias("entity"), "r.column_name", "r.changes", "r.keys_changed")


def value_origins(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """For each key and business column that the drops have set, the sheet row that set its present value.

    A row that repeats the stored value sets nothing; one that inserts a key
    sets all columns, nulls included.
    """
    apps = applications(stored, records, spec).where(~F.col("is_stored"))
    row = F.struct("source_file", "sheet_row")
    last = apps.groupBy(F.col(spec.key).alias("business_key")).agg(*[
        F.max_by(row, F.when(F.col("prev").isNull() | changed, F.col("step"))).alias(c) for c, changed in _diff_flags(spec)])
    origins = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("row")) for c in spec.value_columns]))
    return last.select("business_key", origins.alias("o")).where("o.row IS NOT NULL").select(
        F.lit(spec.name).alias("entity"), "business_key", "o.column", "o.row.source_file", "o.row.sheet_row")


def label_periods(stored: DataFrame, records: DataFrame, spec: EntitySpec, labels: tuple[str, ...]) -> DataFrame:
    """The periods in which a key kept the same `labels`, over all accepted drops.

    valid_from is null if the stored table had them already, valid_to if they
    still hold. Files that arrive at the same moment take effect together.
    """
    now = F.struct(*labels).alias("now")
    moved = accepted_rows(records, spec).groupBy(spec.key, "received_at").agg(
        F.max_by(F.struct(*labels), F.struct("source_file", "sheet_row")).alias("now"))
    start = stored.select(spec.key, F.lit(None).cast(moved.schema["received_at"].dataType).alias("received_at"), now)
    order = Window.partitionBy(spec.key).orderBy(F.col("received_at").asc_nulls_first())
    opened = (start.unionByName(moved).withColumn("was", F.lag("now").over(order))
              .where(F.col("was").isNull() | ~F.col("now").eqNullSafe(F.col("was"))))
    return opened.select(spec.key, "now.*", F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(order).alias("valid_to"))


def history(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every version of each key's business columns, with validity intervals.

    Version 1 is the stored row (valid from its created_at) or the first
    inserted row (valid from its file's arrival); each later application that
    changes a column opens the next version and closes the previous one.
    """
    apps = applications(stored, records, spec)
    opens = F.col("prev").isNull() | _any_change(spec)
    since = F.when(F.col("is_stored"), F.col("created_at")).otherwise(utc_wall_clock(F.col("received_at")))
    versions = apps.where(opens).select(spec.key, "step", "v", since.alias("valid_from"))
    order = Window.partitionBy(spec.key).orderBy("step")
    versions = (versions.withColumn("version", F.row_number().over(order).cast("int"))
                .withColumn("valid_to", F.lead("valid_from").over(order)))
    return versions.select(
        spec.key, "version", *[F.col(f"v.{c}").alias(c) for c in spec.value_columns],
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def transfers(history_df: DataFrame, key: str = "employee_id",
              watched: tuple[str, ...] = ("country", "factory", "position")) -> DataFrame:
    """Versions whose site or position differs from the previous version's."""
    order = Window.partitionBy(key).orderBy("version")
    prev = {c: F.lag(c).over(order) for c in watched}
    with_prev = history_df.select(key, "version", "valid_from", *watched,
                                  *[prev[c].alias(f"from_{c}") for c in watched])
    moved = None
    for c in watched:
        flag = ~_same(F.col(c), F.col(f"from_{c}"))
        moved = flag if moved is None else moved | flag
    return with_prev.where((F.col("version") > 1) & moved).select(
        key, "version", F.col("valid_from").alias("changed_at"),
        *[F.col(f"from_{c}") for c in watched], *[F.col(c).alias(f"to_{c}") for c in watched])


def deadline_shifts(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Tasks whose deadline the drops moved: how often, from what, to what."""
    apps = applications(stored, records, spec)
    moved = F.col("prev").isNotNull() & ~_same(F.col("v.deadline"), F.col("prev.deadline"))
    per_task = apps.groupBy(spec.key).agg(
        F.count(F.when(moved, 1)).alias("shifts"),
        F.min_by(F.col("prev.deadline"), F.when(moved, F.col("step"))).alias("first_deadline"),
        F.max_by(F.col("v.deadline"), F.col("step")).alias("last_deadline"))
    return per_task.where(F.col("shifts") > 0).select(
        spec.key, "shifts", "first_deadline", "last_deadline",
        F.datediff("last_deadline", "first_deadline").cast("int").alias("net_days"))
