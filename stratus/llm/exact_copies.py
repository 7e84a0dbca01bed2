"""Exact copies of texts, white space aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are identical once ASCII white space is deleted, and name one to keep.

    Of equal texts the one with the most characters stays, then the smallest id.  Returns one
    row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  A null text counts as empty, so null, empty and blank texts are copies of
    one another.  A null id comes after all others.  Other columns are not looked at.

    Texts are grouped by a 128-bit hash together with the normalised text itself, so every
    group is confirmed byte by byte.  Copies are combined where they are read, which leaves one
    row per task of even the largest group.  Documents then find their group by their digests.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    keyed = docs.select(F.col(id_col).alias("id"), plain.alias("plain"),
                        F.struct((-F.char_length(text)).alias("shorter"),
                                 F.col(id_col).isNull().alias("unnamed"),
                                 F.col(id_col).alias("id")).alias("rank"))
    groups = (keyed.groupBy(F.unhex(F.md5("plain")).alias("hash"), "plain")
              .agg(F.min("rank").alias("first"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("plain", 256).alias("text_sha256"),
                      F.col("first.id").alias("keep_id"), "group_size"))
    digests = keyed.select("id", F.unhex(F.md5("plain")).alias("hash"),
                           F.sha2("plain", 256).alias("text_sha256"))
    return (digests.join(groups, ["hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
