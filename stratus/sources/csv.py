"""CSV files: a header row, no index, and missing-value tokens read as NULL.

Spark's CSV reader accepts a single ``nullValue`` token, so files are read as
text first; the tokens below become NULL and only then are fields cast to the
schema (casting 'NA' to a number fails under ANSI mode).  Text keeps its
leading and trailing spaces in both directions: station names are matched
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text read as missing by the common CSV readers: the empty string and these tokens.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
                  "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
                  "-1.#QNAN"]

_TEXT_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "escape": '"'}
# Files write NULL as an empty unquoted field and the empty string as "".  On
# reading, the reader's own null token is set to text that never occurs, so an
# unquoted empty field still reads as NULL while "" stays an empty string.
_READ_NULL_TOKEN = "\u0000<null>\u0000"


def missing_token(c: Column) -> Column:
    """True when the text is one of the missing-value tokens (NULL counts too)."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def write_csv(df: DataFrame, path: str) -> None:
    """Header, no index; NULL is written as an empty field."""
    (df.write.mode("overwrite").options(**_TEXT_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType,
             missing_text: bool = False) -> DataFrame:
    """Read the columns of ``schema`` from a CSV by their names in its header.

    Missing-value tokens become NULL in all columns but text; with ``missing_text`` in those
    too.  Columns that the schema does not name are left out, in any order of the file.
    """
    st = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    raw = (spark.read.options(**_TEXT_OPTIONS).option("nullValue", _READ_NULL_TOKEN)
           .option("emptyValue", "").option("enforceSchema", "false").csv(path))
    cols = []
    for f in st.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and not missing_text:
            cols.append(c.alias(f.name))
        else:
            cols.append(F.when(~missing_token(c), c).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
