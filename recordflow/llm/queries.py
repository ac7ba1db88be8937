"""The corpus operators applied to whole tables of a folder.

Each function takes ``(spark, data_dir)``. Texts and spans that an operator
returns are reduced to digests here, so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.llm.archives import marked_revisits, read_archives, write_archives
from recordflow.llm.benchmark_leaks import benchmark_leaks
from recordflow.llm.chat_format import format_conversations, read_conversations
from recordflow.llm.exact_copies import exact_copies
from recordflow.llm.language_model import language_scores
from recordflow.llm.near_copies import near_copies
from recordflow.llm.packing import pack_documents, read_tokenizer
from recordflow.llm.personal_data import personal_data
from recordflow.llm.phrases import collocations
from recordflow.llm.repeated_passages import repeated_passages
from recordflow.llm.token_counts import read_pieces, token_counts
from recordflow.llm.toxicity import ToxicityModel, labelled_sample, toxicity_scores, train_toxicity
from recordflow.llm.whitening import whitened_embeddings
from recordflow.session import new_work_folder

#: Scores from here on count as toxic.
TOXIC_SCORE = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable number below ``folds`` for each document; fold 1 is held out from learning."""
    return F.crc32(doc_id.cast("string")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left after removing passages of 13 words or more that an earlier document has."""
    found = repeated_passages(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"),
                        F.size("spans").alias("n_spans"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the copy that stays of all texts equal to it but for white space."""
    return exact_copies(table(spark, data_dir, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learned from the labelled documents outside fold 1 of 3."""
    return train_toxicity(labelled_sample(docs, labels.where(fold(F.col("doc_id"), 3) != 1)))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is toxic, and whether it was held out from learning."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity_scores(docs, toxicity_model(docs, table(spark, data_dir, "labels")))
    return scores.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log probability under word frequencies and under the language model."""
    return language_scores(table(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) == 1)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words and its tokens in a 32,000-piece vocabulary."""
    return token_counts(table(spark, data_dir, "documents"), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and positions of personal data."""
    found = personal_data(table(spark, data_dir, "documents"))
    base = ("email", "ip", "card", "phone")
    written = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    number = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(written(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        written(F.col("findings")).alias("spans"),
                        F.array_max(F.transform("findings", lambda s: s["score"])).alias("top_score"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of what reading its training text and loss mask gives back."""
    read = read_conversations(format_conversations(turns))
    written = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents in windows of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(docs, read_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of each document lies after packing with the corpus's own mixture of sources."""
    return packed_pieces(table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group it belongs to by links of similarity 0.75 or more."""
    return near_copies(table(spark, data_dir, "documents"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its first eight uncorrelated components of equal variance."""
    return whitened_embeddings(table(spark, data_dir, "embeddings"))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the 2,000 phrases of two or three words whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page, what its record says after all pages are written to archives and read again."""
    folder = new_work_folder(spark, "archives")
    write_archives(marked_revisits(table(spark, data_dir, "pages")), folder)
    page = lambda record: F.regexp_extract(record, "^<urn:page:(-?[0-9]+)>$", 1)
    number = lambda record: F.when(page(record) != "", page(record).cast("long"))
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "problem")
