"""A Spark data source that writes text files under names of their own.

    spark.dataSource.register(NamedFiles)
    rows.write.format("named_files").mode("append").save(folder)

Each row has a file_name and a text, and becomes one line of that file. The
caller brings a file's rows together in one partition, in their order. With
the option `join`, a text is the path of a file whose content is added. Tasks
write beside each other into a working folder; only when all have succeeded
do the files appear under their names. A failed or repeated task leaves
nothing behind, and an existing file is never replaced.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder, given as a path or as a URI in Spark's spelling."""
    if ":" not in path.split("/")[0]:
        path = os.path.abspath(path)
    uri = re.sub(r"^file:/(?!/)", "file:///", path.replace("s3a://", "s3://", 1))
    return fs.FileSystem.from_uri(uri)


@dataclass
class Written(WriterCommitMessage):
    """The files that one task wrote: name and working path of each."""

    files: list[tuple[str, str]]


class NamedFilesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, join: bool = False):
        self.folder = folder
        self.join = join
        self.working = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        target, root = open_folder(self.folder)
        target.create_dir(f"{root}/{self.working}", recursive=True)
        files: list[tuple[str, str]] = []
        name, out = None, None
        try:
            for batch in iterator:
                for file_name, text in zip(batch.column("file_name").to_pylist(), batch.column("text").to_pylist()):
                    if file_name != name:
                        if out:
                            out.close()
                        name, path = file_name, f"{root}/{self.working}/{uuid.uuid4().hex}"
                        out = target.open_output_stream(path)
                        files.append((name, path))
                    if self.join:
                        source, piece = open_folder(text)
                        with source.open_input_stream(piece) as content:
                            shutil.copyfileobj(content, out, 1 << 20)
                    else:
                        out.write(f"{text}\n".encode())
        finally:
            if out:
                out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        target, root = open_folder(self.folder)
        files = [f for m in messages if m for f in m.files]
        names = [name for name, _ in files]
        taken = [i.base_name for i in target.get_file_info([f"{root}/{n}" for n in names]) if i.type != fs.FileType.NotFound]
        if taken or len(set(names)) < len(names):
            self.clear()
            raise ValueError(f"files exist already: {taken}" if taken else "rows of one file came from several partitions")
        for name, path in files:
            target.move(path, f"{root}/{name}")
        self.clear()

    def abort(self, messages: list[Written | None]) -> None:
        self.clear()

    def clear(self) -> None:
        """Remove the working folder, which this writer alone has made."""
        target, root = open_folder(self.folder)
        if target.get_file_info(f"{root}/{self.working}").type != fs.FileType.NotFound:
            target.delete_dir(f"{root}/{self.working}")


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def schema(self) -> str:
        return "file_name string, text string"

    def writer(self, schema: StructType, overwrite: bool) -> NamedFilesWriter:
        if overwrite:
            raise ValueError("named_files only adds files; write with mode('append')")
        return NamedFilesWriter(self.options["path"], self.options.get("join") == "true")
