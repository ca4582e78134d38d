"""Read tables from a corpus directory and train models on its labelled documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrace.llm.examples import in_fold
from airtrace.llm.neighbour_quality import QualityModel, fit_quality
from airtrace.llm.pretokens import tokenizer_file
from airtrace.llm.token_counts import MergeRules, load_merge_rules
from airtrace.llm.toxicity import ToxicityModel, fit_toxicity

COUNTING_VOCABULARY = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_counting_rules() -> MergeRules:
    return load_merge_rules(tokenizer_file(COUNTING_VOCABULARY))


def quality_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return in_fold(2, 4)


def toxicity_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the toxicity model."""
    return in_fold(0, 5)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_labels(spark, data_dir, "quality", quality_holdout())
    return fit_quality(read_corpus_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = _read_training_labels(spark, data_dir, "toxic", toxicity_holdout())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_holdout).select("doc_id", col(label_col).alias("label"))
