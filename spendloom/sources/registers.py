"""Small JSON metadata files stored next to the tables, for state that jobs need without listing or scanning a table."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from spendloom.session import PARQUET_OPTIONS


@dataclass(frozen=True)
class AtomicDocument:
    """A JSON document on any Hadoop file system. Writes are atomic, so readers never see a partial document."""

    spark: SparkSession
    path: str

    def get(self) -> object:
        """Return the document, or None if it has not been set."""
        file_context = self._files()
        path = self._hadoop.Path(self.path)
        if not file_context.util().exists(path):
            return None
        stream = file_context.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def set(self, document: object) -> None:
        """Atomically replace the document. Dates are serialized as strings."""
        temp_path = self._hadoop.Path(f"{self.path}.draft")
        stream = temp_path.getFileSystem(self._configuration()).create(temp_path)
        try:
            stream.write(json.dumps(document, default=str).encode())
        finally:
            stream.close()
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._files().rename(temp_path, self._hadoop.Path(self.path), options)

    @property
    def _hadoop(self):
        return self.spark._jvm.org.apache.hadoop.fs

    def _configuration(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in PARQUET_OPTIONS.items():
            hadoop_conf.set(key, value)
        return hadoop_conf

    def _files(self):
        hadoop_conf = self._configuration()
        fs_uri = self._hadoop.Path(self.path).getFileSystem(hadoop_conf).getUri()
        return self._hadoop.FileContext.getFileContext(fs_uri, hadoop_conf)
