"""Notebook files of a workspace, stored so that they can be found by their path.

A workspace object lies at its own path below the workspace's folder, and the end
of its file name says what it is: ``report.PYTHON.notebook`` is the notebook
``report`` in Python, ``report..notebook`` one without a language and
``notes.txt.file`` the plain file ``notes.txt``.  These files hold the text and a
line end after it, since Spark's readers pass over empty files.  Source files put
there by hand (``report.py``) are notebooks, too, and hold their text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.sources.files import write_files
from datacollab.sources.results import qualified

NOTEBOOK, FILE = "NOTEBOOK", "FILE"
LANGUAGES = {"py": "PYTHON", "sql": "SQL", "scala": "SCALA", "r": "R"}  # by the extension of source files


def write_notebook_files(objects: DataFrame, folder: str) -> DataFrame:
    """Writes notebooks and plain files (``path, object_type, language, content``) below ``folder``.

    Objects of other types are left out, and NULL contents give empty files.
    Returns the files' names and whether they are new; they are written when
    the result is computed.
    """
    ending = F.when(F.col("object_type") == NOTEBOOK, F.concat(F.lit("."), F.coalesce("language", F.lit("")), F.lit(".notebook")))
    marked = F.concat("path", F.coalesce(ending, F.lit(".file")))
    files = objects.where(F.col("object_type").isin(NOTEBOOK, FILE))
    return write_files(files.select(F.split(marked, "/").alias("names"), F.concat(F.coalesce("content", F.lit("")), F.lit("\n")).alias("content")), folder)


def _name(part: Column) -> Column:
    """What :func:`~datacollab.sources.files.file_name` made a part of a path from."""
    # A plus sign stands for itself in a file name, but for a space to url_decode.
    return F.when(part == "%", "").otherwise(F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))))


def scan_code_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as ``path, object_type, language, content``.

    ``path`` is the object's path in the workspace, without the folder and the
    ending.  ``language`` is NULL for plain files and notebooks that have none;
    a source file keeps its extension in its path, and is missing if it is empty.
    An empty folder gives no rows.
    """
    root = qualified(spark, folder).rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    parts = F.split(F.substr("path", F.lit(len(root) + 2)), "/")
    found = files.select(F.array_join(F.transform(parts, _name), "/").alias("name"),
                         F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
    notebook, extension = r"(?s)\A(.*)\.([^./]*)\.notebook\z", F.lower(F.regexp_extract("name", r"\.([A-Za-z]+)\z", 1))
    marked, plain = F.col("name").rlike(notebook), F.col("name").endswith(".file")
    source = F.try_element_at(F.create_map(*[F.lit(x) for known in LANGUAGES.items() for x in known]), extension)
    language = F.when(marked, F.nullif(F.regexp_extract("name", notebook, 2), F.lit(""))).otherwise(source)
    return found.select(
        F.when(marked, F.regexp_extract("name", notebook, 1)).otherwise(F.regexp_replace("name", r"\.file\z", "")).alias("path"),
        F.when(marked | source.isNotNull(), NOTEBOOK).otherwise(FILE).alias("object_type"), language.alias("language"),
        F.when(marked | plain, F.regexp_replace("content", r"\n\z", "")).otherwise(F.col("content")).alias("content"))
