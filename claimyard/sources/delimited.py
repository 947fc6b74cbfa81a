"""Round-trip reading and writing of delimited text files with a header row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimyard.sources.textfiles import CRLF, LF

# Quoted values may span lines, so files are not splittable. Cap the file size to keep reads parallel.
RECORDS_PER_FILE = 250_000


@dataclass(frozen=True)
class DelimitedFormat:
    """A CSV dialect. Fields containing the separator, quotes or line breaks are quoted, and null is an empty field.

    Empty strings are written as null unless ``keeps_empty`` is set. With CRLF line endings, every line break within
    a value is written as CRLF and read back as LF.
    """

    separator: str
    ending: str = LF
    keeps_empty: bool = False

    def write(self, df: DataFrame, path: str, folder_by: str | None = None) -> None:
        """Write files with a header row, optionally partitioned by the ``folder_by`` column."""
        if self.ending == CRLF:
            string_columns = [
                name
                for name, data_type in df.dtypes
                if data_type == "string" and name != folder_by
            ]
            df = df.withColumns(
                {
                    name: F.replace(name, F.lit(CRLF), F.lit(LF))
                    for name in string_columns
                }
            )
        writer = df.write.options(
            **self._options,
            lineSep=self.ending,
            emptyValue='""' if self.keeps_empty else "",
            maxRecordsPerFile=RECORDS_PER_FILE,
        )
        (writer.partitionBy(folder_by) if folder_by else writer).csv(path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read all files under ``path``, failing on any header or value that does not match ``schema``."""
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        # Read doubles as strings and cast them: the CSV reader parses 'NaN' but not the 'nan' that other tools write.
        double_columns = [
            field.name for field in target_schema if field.dataType == DoubleType()
        ]
        read_fields = [
            (
                StructField(field.name, StringType())
                if field.name in double_columns
                else field
            )
            for field in target_schema
        ]
        reader = spark.read.schema(StructType(read_fields)).options(
            **self._options,
            multiLine=True,
            recursiveFileLookup=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        if self.keeps_empty:
            # With a null sentinel that never occurs, quoted empty strings are preserved and unquoted ones stay null.
            reader = reader.option("nullValue", "\0")
        return reader.csv(str(path)).withColumns(
            {name: F.col(name).cast("double") for name in double_columns}
        )

    @property
    def _options(self) -> dict[str, object]:
        return {
            "sep": self.separator,
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }


CSV = DelimitedFormat(",", keeps_empty=True)
PIPE_DELIMITED = DelimitedFormat("|")
PIPE_DELIMITED_CRLF = DelimitedFormat("|", CRLF)
