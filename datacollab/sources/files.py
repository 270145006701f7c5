"""Texts of a table as files of their own, written by the tasks that hold them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame


# Separators, characters that Spark's readers take for a part of a URL, and those that hide a file.
_SPECIAL = re.compile(r"^[._]+|[%/:\\\x00-\x1f\x7f]")


def file_name(name: str) -> str:
    """``name`` as one part of a path: it can't leave its folder or open another, and readers see it."""
    return _SPECIAL.sub(lambda m: "".join(f"%{ord(c):02X}" for c in m[0]), name) or "%"


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Writes every row's ``content`` as a file below ``folder``.

    ``names`` (array of strings) gives the folders and the file's name.  A file
    appears under its name only when complete, and one that is already there
    stays as it is, so a repeated task or run does no harm.  Returns ``names``
    and ``added`` (whether the file is new); the files are written when the
    result is computed.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for frame in frames:
            added = []
            for names, content in zip(frame.names, frame.content, strict=True):
                parts = [base.rstrip("/"), *map(file_name, names)]
                path = "/".join(parts)
                added.append(store.get_file_info(path).type == fs.FileType.NotFound)
                if added[-1]:
                    store.create_dir("/".join(parts[:-1]), recursive=True)
                    unfinished = f"{'/'.join(parts[:-1])}/.{uuid.uuid4().hex}"
                    with store.open_output_stream(unfinished) as out:
                        out.write(content.encode())
                    store.move(unfinished, path)
            yield pd.DataFrame({"names": frame.names, "added": added})

    return files.select("names", "content").mapInPandas(write, "names array<string>, added boolean")
