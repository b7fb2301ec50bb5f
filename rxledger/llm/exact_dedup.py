"""Exact duplicates, with frequent texts split from the rest.

A text copied very often would send all its rows to one task. A Misra-Gries
style sketch (``approx_top_k``) names the candidates for such texts in one
pass. Their exact counts and first rows are computed with map-side partial
sums and broadcast, so their rows never shuffle. All other texts are rare
enough for an ordinary shuffle on the digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import materialize, whole_text, with_first

# Any white space other than one plain space between words.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, digest)``: SHA-256 (hex) of each text with white space runs read as one space."""
    normalized = F.regexp_replace(whole_text(text_col), _UNEVEN_SPACE, " ")
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalized, 256).alias("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents of equal text; one row per document.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` (true for the row that stays) and ``text_sha256``. Texts are equal
    when they are identical after every run of white space is replaced by one
    space. A null text counts as empty. Other columns are ignored, and an
    empty table gives an empty result.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "text_digests")
    grouped = with_first(digests, "digest", F.col("doc_id"))
    return grouped.select(
        "doc_id",
        F.col("first").alias("keep_id"),
        F.col("key_rows").alias("group_size"),
        (F.col("doc_id") == F.col("first")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
