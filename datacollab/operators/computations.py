"""Running approved code as a job.

A job is a parameterised computation over the parties' tables.  Its
parameters are JSON text and must name an ``output`` path (a string).  Two
forms are supported:

* :func:`run_transform`: a Python function from DataFrames to a DataFrame;
* :func:`run_sql_steps`: named SQL statements, each published as a temporary
  view; the last view is inserted into a table at the output path, created
  empty with the view's schema on first use.  Parameters are bound as named
  markers (``:name``, ``IDENTIFIER(:name)`` for table names), never pasted
  into the text.

Results are appended (a rerun appends again), overwritten or merged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from datacollab.operators.matching import MATCH_SQL
from datacollab.sources import results

# The match job as SQL steps: one view joining the two parties on user.
MATCH_STEPS = (("match_rows", MATCH_SQL),)


def job_output(parameters: str) -> str:
    """The ``output`` path of a job's parameters; raises if it is missing."""
    try:
        params = json.loads(parameters) if parameters else None
    except ValueError as exc:
        raise ValueError(f"job parameters are not valid JSON: {exc}") from exc
    output = params.get("output") if isinstance(params, dict) else None
    if not isinstance(output, str) or not output:
        raise ValueError("job parameters must name an 'output' path")
    return output


def run_transform(fn: Callable[..., DataFrame], inputs: dict[str, DataFrame], parameters: str,
                  mode: str = "append", merge_key: str | None = None, format: str = "parquet") -> DataFrame:
    """Apply ``fn(**inputs)`` and write the result to the job's output.

    ``mode`` is ``append`` (returns the rows added), ``overwrite`` or
    ``merge`` (upsert on ``merge_key``; both return what the output holds).
    """
    output = job_output(parameters)
    result = fn(**inputs)
    if mode == "append":
        return results.append_result(result, output, format)
    if mode == "overwrite":
        return results.overwrite_result(result, output, format)
    if mode == "merge":
        if not merge_key:
            raise ValueError("merge needs a key")
        spark = result.sparkSession
        if results.has_data(spark, output):
            target = spark.read.format(format).load(output)
        else:
            target = spark.createDataFrame([], result.schema)
        return results.merge_result(target, result, merge_key, output, format)
    raise ValueError(f"unknown mode {mode!r}")


def run_sql_steps(spark: SparkSession, steps: Sequence[tuple[str, str]], parameters: str,
                  table: str, args: dict | None = None, format: str = "parquet") -> DataFrame:
    """Evaluate named SQL steps as temporary views with bound parameters and
    insert the last one into ``table`` at the job's output path.  Returns the
    rows this run inserted."""
    output = job_output(parameters)
    bound = dict(args or {})
    last = None
    for view, text in steps:
        used = {k: v for k, v in bound.items() if f":{k}" in text}
        spark.sql(text, args=used).createOrReplaceTempView(view)
        last = view
    if last is None:
        raise ValueError("no steps")
    return results.insert_result(spark, last, table, output, format)
