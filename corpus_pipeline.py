"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.llm.credentials import mask_secrets
from deckhand.llm.frames import durable, read_table
from deckhand.llm.languages import fit_languages, identify_languages
from deckhand.llm.mixing import mix_documents
from deckhand.llm.packing import pack, tokenize
from deckhand.llm.similarity import link_texts, same_text, with_hash
from deckhand.operators.membership import bounded_broadcast
from deckhand.session import shared_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus labels; fill in missing labels."""
    docs = docs.select(*COLUMNS)
    found = identify_languages(docs, fit_languages(docs)).where(~F.col("rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id, null last.

    Rows that share an id, or have none, are told apart by their texts.  Of rows that repeat
    both, one stays.
    """
    docs = docs.select(*COLUMNS)
    texts = link_texts(docs).groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("rows"), F.min("first").alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    extra = durable(texts.select("doc_id", "text_hash", (~is_first).alias("copy"), "rows").where("copy or rows > 1"))
    copies, repeated = (bounded_broadcast(extra.where(which)) for which in ("copy", "not copy"))
    docs = with_hash(docs)
    kept = docs.join(copies, same_text(docs, copies), "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, same_text(kept, repeated), "left_anti").union(
            kept.join(repeated, same_text(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text_hash"]))
    return kept.select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask passwords, keys and other credentials in the texts."""
    masked = mask_secrets(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that sources reach their target weights; some are left out, some repeat."""
    return mix_documents(docs.select(*COLUMNS))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The tokens of each document and their places in the training sequences.

    To get a sequence, join the ``ids`` of its rows in the order of ``offset``.  They are
    little-endian unsigned 16-bit numbers.
    """
    return pack(tokenize(docs, id_type="<u2"))


STAGES = [
    ("known_languages", known_languages),
    ("without_copies", without_copies),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run all stages over the documents under ``root``.

    Each stage but the last writes its rows to a folder of its own and the next one reads
    them, so that a failed stage repeats none before it.  These folders lie in ``folder``,
    which must not hold any of them yet; without it, in a new ``corpus-...`` folder in the
    cluster's shared one.  They can be removed once the result is written.
    """
    docs = read_table(spark, root, "documents")
    folder = folder or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, root)
