"""Exact copies of texts, with very common texts taken out of the shuffle.

A Misra-Gries summary (Spark's frequent-items sketch) proposes the digests that
hold a notable share of all rows. Their groups are counted and their winners
chosen by partial aggregation, and the few winners are broadcast, so rows of
very common texts are resolved where they lie. All other digests go through an
ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from recordflow.llm.frames import checkpointed, id_and_text, one_row_each

#: Removed before texts are compared.
BLANKS = "[\\x20\\x09-\\x0D]+"


def without_blanks(text: Column) -> Column:
    return F.regexp_replace(text, BLANKS, "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 common_share: float = 0.001) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they agree without white space. Of a group, the longest
    original text stays, then the smallest id. Returns a row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    A digest is common when it holds over ``common_share`` of all rows, so at
    most ``1 / common_share`` digests are ever broadcast. NULL texts count as
    empty, and empty texts are equal to each other. A NULL id loses against any
    other and is kept only when its group has no other id. Rows repeated under
    one id and text are one document: all carry the same ``kept``.
    """
    rows = checkpointed(id_and_text(docs, id_col, text_col).select(
        "doc", F.sha2(without_blanks(F.col("text")), 256).alias("digest"),
        # the complement turns "smallest id" into "largest", without overflow
        F.struct(F.char_length("text").alias("size"), F.bitwise_not(F.col("doc")).alias("order")).alias("rank")))
    tracked = 1 << max(8, int(4 / common_share).bit_length())
    found = rows.agg(F.expr(f"approx_top_k(digest, {int(1 / common_share)}, {tracked})").alias("top"),
                     F.count("*").alias("n"))
    proposed = (found.select("n", F.explode("top").alias("t"))
                .where(F.col("t.count") > F.col("n") * common_share).select(F.col("t.item").alias("digest")))
    best = [F.max("rank").alias("best"), F.count("*").alias("group_size")]
    winners = checkpointed(rows.join(F.broadcast(proposed), "digest", "left_semi").groupBy("digest").agg(*best))
    common = rows.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = (rows.join(F.broadcast(winners), "digest", "left_anti")
              .select("*", F.max("rank").over(same).alias("best"), F.count("*").over(same).alias("group_size")))
    keep = F.bitwise_not(F.col("best.order"))
    return common.unionByName(others).select(
        F.col("doc").alias("doc_id"), keep.alias("keep_id"), "group_size",
        F.col("doc").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that :func:`exact_copies` keeps: one of each group.

    Of rows repeated under one id, or without any, the longest original text stays.
    """
    def key(doc, digest):
        return F.concat_ws(" ", digest, doc.cast("string"))

    kept = exact_copies(docs, id_col, text_col).where("kept").select(key(F.col("doc_id"), F.col("text_sha256")).alias("key"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return one_row_each(docs, key(F.col(id_col).cast("long"), F.sha2(without_blanks(text), 256)),
                        F.struct(F.char_length(text), F.xxhash64(text)), kept)
