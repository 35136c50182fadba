"""Pipeline from raw documents to training token IDs: filter, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
All stages except the last return a subset of the rows of ``docs``, unmodified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.pieces import encode_pieces
from quotemill.llm.queries import PIECE_MODEL, read_corpus_table, training_labels
from quotemill.llm.toxicity import drop_toxic, train_classifier
from quotemill.llm.vocabularies import SentencePieceTokenizer, tokenizer_file
from quotemill.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled ``docs`` and drop toxic documents. Null and empty texts are kept."""
    return drop_toxic(docs, train_classifier(docs, training_labels(spark, sf_dir)))


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep="largest")


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` per row. Empty texts get only the BOS and EOS IDs."""
    encoded = encode_pieces(docs, SentencePieceTokenizer(tokenizer_file(PIECE_MODEL)))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exactly),
    ("jaccard_join", dedup_nearly),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
