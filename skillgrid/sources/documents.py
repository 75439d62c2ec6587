"""JSON documents and partitioned exports for hand-off to other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.schemas import EMPLOYEES_STAGING_COLUMNS

# Keep nulls as JSON null; write dates as 'YYYY-MM-DD'.
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def employees_to_json(employees: DataFrame) -> DataFrame:
    """One JSON object per employee with the twelve staging keys, nulls kept."""
    doc = F.to_json(F.struct(*[F.col(c) for c in EMPLOYEES_STAGING_COLUMNS]), JSON_OPTIONS)
    return employees.select("employee_id", doc.alias("doc"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write the documents as JSON lines (the `doc` text, one per line)."""
    docs.select("doc").write.mode("errorifexists").text(path)


def records_from_json(batches: DataFrame, column: str) -> DataFrame:
    """Expand texts that each hold a JSON array of objects: one row per object, in place of `column`.

    `row_seq` numbers the objects of a text from 1 and `record` is the object's
    own JSON, with all its keys. A text that is no complete array of objects
    gives a single row with row_seq 0 and no record, and stops no other text.
    """
    # As a member of an object, an array can't be followed by anything else.
    whole = F.concat(F.lit('{"batch":'), F.col(column), F.lit("}"))
    objects = F.from_json(whole, "batch array<map<string,string>>").getField("batch")
    texts = F.from_json(whole, "batch array<string>").getField("batch")
    complete = F.coalesce(F.forall(objects, lambda o: o.isNotNull()), F.lit(False))
    rows = F.when(complete, F.transform(texts, lambda t, i: F.struct((i + 1).alias("row_seq"), t.alias("record")))).otherwise(
        F.array(F.struct(F.lit(0).alias("row_seq"), F.lit(None).cast("string").alias("record"))))
    return batches.select(*[c for c in batches.columns if c != column], F.inline(rows))
