"""CSV export that reads back to exactly the same values.

Spark's CSV defaults lose information: surrounding spaces are trimmed, empty
strings read back as null, and quotes inside values are escaped with a
backslash.  These options keep nulls (written as ``\\N``) apart from empty
strings, keep spaces, double embedded quotes and let quoted values span lines.
Array and struct columns must be flattened first.  Files are compressed, since a
table's rows repeat much of their text, and they hold a bounded number of rows,
since a file whose values may span lines is read by a single task.  A text that looks like the
null token gets one more backslash in the file, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "compression": "gzip",
    "maxRecordsPerFile": "1000000",
}

READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, **options) -> str:
    """Write ``df`` as CSV files with a header into ``path``, replacing what was there."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.when(F.col(f"`{c}`").rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")) for c in texts})
    df.write.mode("overwrite").options(**{**WRITE_OPTIONS, **options}).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with the given schema."""
    df = spark.read.schema(schema).options(**{**READ_OPTIONS, **options}).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(f"`{c}`").rlike(r"^\\{2,}N$"), F.substring(f"`{c}`", 2, 1 << 30)).otherwise(F.col(f"`{c}`")) for c in texts})
