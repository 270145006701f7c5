"""What changed since it was last looked at: notebook lines and dataset registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datacollab.operators.intake import schema_text
from datacollab.operators.log import distinct_events

# Letters and signs that older clients cut off the front of the schema texts they recorded.
CUT_FROM_SCHEMAS = "struc<"


def notebook_changes(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Lines that each version adds to or removes from its base.

    ``versions`` are those of ``Replay.versions_to_review``; texts come from the
    code requests of ``log``.  A line counts by its number of copies, so moved
    lines give nothing, and a version without a base adds all its lines.
    """
    one = F.array(F.struct(F.col("version_event_id").alias("source"), F.lit(1).alias("n")),
                  F.struct(F.col("base_event_id").alias("source"), F.lit(-1).alias("n")))
    sides = versions.select("*", F.explode(one).alias("side")).select(*versions.columns, "side.*").where(F.col("source").isNotNull())
    # Only the texts that are compared are read past the filter on their ids.
    texts = distinct_events(log.where(F.col("event_type") == "CODE").join(
        sides.select(F.col("source").alias("event_id")).distinct(), "event_id", "left_semi").select("event_id", "payload"))
    text = F.from_json("payload", "notebook_contents string")["notebook_contents"]
    lines = sides.join(texts.select(F.col("event_id").alias("source"), text.alias("text")), "source").select(
        *versions.columns, "n", F.explode(F.split("text", "\n", -1)).alias("line"))
    changed = lines.groupBy(*versions.columns, "line").agg(F.sum("n").alias("more")).where(F.col("more") != 0)
    return changed.select(*versions.columns, "line", F.when(F.col("more") > 0, "ADDED").otherwise("REMOVED").alias("change"),
                          F.abs("more").alias("copies"))


def outdated_registrations(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fields in which a registered dataset differs from the catalog's table of its name.

    Schemas are compared without the letters that older clients cut off their
    front.  A NULL in the registration differs from any text.
    """
    def uncut(text: Column) -> Column:
        return F.regexp_replace(text, f"^[{CUT_FROM_SCHEMAS}]+", "")

    now = catalog.select(F.col("table_name").alias("name"), F.struct(
        "location", "format", schema_text(F.col("columns")).alias("schema")).alias("now"))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("registered"), F.col("now")[f].alias("actual"))
                       for f in ("location", "format", "schema")])
    both = registry.join(now, "name").select("name", "participant_name", F.explode(fields).alias("f")).select("name", "participant_name", "f.*")
    as_compared = [F.when(F.col("field") == "schema", uncut(F.col(c))).otherwise(F.col(c)) for c in ("registered", "actual")]
    return both.where(~as_compared[0].eqNullSafe(as_compared[1])).select("name", "field", "participant_name", "registered", "actual")
