"""From raw documents to token ids: filter, deduplicate, anonymize, mix, encode.

Each stage takes the documents that the one before it kept.  All but the last
return the columns they were given; the last adds token_ids and leaves out
the text.  Null and empty texts pass every stage but mixing, which has no
tokens to take from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import cotraining, minhash, mixing, pseudonyms, word_bpe
from quarry.session import materialize
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = cotraining.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(model.score(docs) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id.

    Texts count as near duplicates from 80 per cent of shared five-word
    shingles.  Rows are told apart by a key of their own, since doc_id may be
    null or repeated; a null doc_id comes last.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    found = minhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), percent=80)
    groups = materialize(
        found.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.__row")
    gone = materialize(groups.select("__row").join(kept, "__row", "left_anti"))
    return rows.join(gone, "__row", "left_anti").select(docs.columns)


def hide_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, with the session's key."""
    return pseudonyms.pseudonymize(docs, spark.conf.get("spark.quarry.pseudonym.key", "public"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the languages, and the sources within each, equal shares of the tokens.

    Small sources are read up to twice; a second reading is a second row.
    """
    counted = materialize(docs.withColumn("__n_tokens", word_bpe.token_count("text", word_bpe.tokenizer_file())))
    return mixing.mix(counted, ["lang", "source"], max_epochs=2, seed=1, tokens="__n_tokens").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    return word_bpe.encode(docs, word_bpe.tokenizer_file()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_people),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
