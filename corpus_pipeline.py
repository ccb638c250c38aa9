"""Turn raw documents into packed training sequences.

``STAGES`` are applied in order, each to all that the one before kept:

1. ``language``         documents without a recognisable language go; missing language labels are filled in.
2. ``near_duplicates``  one document of each near-duplicate group stays.
3. ``secrets``          credentials in texts are masked; no document goes.
4. ``mixing``           documents are taken as often as their source's weight asks.
5. ``packing``          texts become token sequences of fixed length.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import language, mixing, near_duplicates, packing, secrets
from riskfold.llm.text import read_text_table
from riskfold.sources.sinks import checkpoint_dir

#: Below this mean probability no language stands out in a text.
LEAST_SURE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those where no learned language stands out; fill in missing labels.

    Without any label to learn from, no text can be told from the others, and all stay.
    """
    model = language.learn_languages(docs.where(~language.is_held_out(F.col("doc_id"))))
    if not model.labels:
        return docs
    found = language.predict_languages(docs, model)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SURE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared checkpoint folder."""
    docs = read_text_table(spark, tables_dir)
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
