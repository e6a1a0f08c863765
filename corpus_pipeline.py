"""Convert raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. Documents
have at least ``doc_id``, ``text``, ``source`` and ``n_chars``, and every stage except the last
preserves its input columns. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.llm import bpe, jaccard, quality
from sparkcurves.llm.boilerplate import remove_boilerplate
from sparkcurves.llm.jobs import WORD_TOKENIZER, fit_toxicity_model
from sparkcurves.llm.packing import pack_documents
from sparkcurves.llm.vocabulary import Vocabulary
from sparkcurves.session import create_session_builder
from sparkcurves.sources.tables import read_table
from sparkcurves.workspace import resolve_output_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the default quality policy, dropping null and empty texts.

    Duplicate rows are kept or dropped together. There is no maximum text length.
    """
    return quality.filter_by_policy(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows classified as toxic by a model trained on the labels in ``sf_dir``.

    Null texts are kept, and duplicate rows are kept or dropped together. A long text is dropped if
    it contains a toxic passage, never because of its length alone.
    """
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat across a source's documents, and update ``n_chars``.

    Documents containing only boilerplate and blank lines are dropped. Identical texts within a
    source are counted once, so duplicate rows are all kept for the next stage. Null and empty texts
    are unchanged, and long texts are processed without truncation.
    """
    cleaned_docs = remove_boilerplate(
        docs, host="source", count_copies=False, count_as=None, drop_emptied=True
    )
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity of 0.8 over five-word shingles. Duplicate rows are
    reduced to one. Texts without words never match and are kept. Long texts are compared in full.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with their ids, into 2,048-token sequences.

    A null or empty text becomes a single separator token, and a long text is split into chunks.
    Duplicate rows are each packed separately.
    """
    return pack_documents(
        bpe.encode(docs, Vocabulary.named(WORD_TOKENIZER), packed=True)
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``output_dir``, which defaults to a new
    directory in the shared workspace, so losing an executor only recomputes part of one stage.
    """
    output_path = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table for each stage")
    args = parser.parse_args()
    run(create_session_builder("corpus-pipeline").getOrCreate(), args.data, args.output)


if __name__ == "__main__":
    main()
