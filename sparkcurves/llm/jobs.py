"""Jobs that apply each corpus operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the directory given by ``TOKENIZER_DIR``.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcurves.llm import bpe, quality
from sparkcurves.llm.blocks import text_or_empty
from sparkcurves.llm.boilerplate import remove_boilerplate
from sparkcurves.llm.extraction import extract_main_text
from sparkcurves.llm.jaccard import JaccardJoin
from sparkcurves.llm.mixing import plan_mixture, word_count
from sparkcurves.llm.neighbours import VectorIndex
from sparkcurves.llm.packing import pack_documents
from sparkcurves.llm.repeats import strongest_run, with_repeat_runs
from sparkcurves.llm.shards import write_shards
from sparkcurves.llm.token_counts import count_tokens
from sparkcurves.llm.toxicity import DECISION_THRESHOLD, ToxicityModel
from sparkcurves.llm.vector_codes import compress_vectors
from sparkcurves.llm.vocabulary import Vocabulary
from sparkcurves.operators.joins import attach
from sparkcurves.operators.ordering import with_position
from sparkcurves.sources.publishing import publish
from sparkcurves.sources.tables import read_table
from sparkcurves.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = "<|endoftext|>"
CONTEXT_LIMIT = 1024
HOLDOUT_MODULUS = 5
QUERY_MODULUS = 100
# Weights assigned to sources round-robin, and the mixture size as a multiple of the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_VOLUME = 1.5


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing."""
    vocabulary = Vocabulary.named(WORD_TOKENIZER, tokenizer_dir)
    encoded_df = bpe.encode(_read_texts(spark, data_dir), vocabulary, packed=True)
    return pack_documents(encoded_df, keep_ids=False)


def round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for auditing both steps."""
    vocabulary = Vocabulary.named(BYTE_TOKENIZER, tokenizer_dir)
    encoded_df = bpe.encode(_read_texts(spark, data_dir), vocabulary, packed=True)
    return bpe.decode(encoded_df, vocabulary, output="decoded").select(
        "doc_id",
        F.floor(F.length("ids") / bpe.PACKED_ID.itemsize).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    vocabulary = Vocabulary.named(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write the tokenized documents as shuffled binary shards and return the file listing.

    An index table written alongside the shards maps each slot to the documents it contains.
    """
    vocabulary = Vocabulary.named(BYTE_TOKENIZER, tokenizer_dir)
    return write_shards(
        bpe.encode(_read_texts(spark, data_dir), vocabulary, packed=True),
        resolve_output_folder(spark, output_dir, "training_shards"),
        vocabulary_size=len(vocabulary.tokens),
        separator=vocabulary.special[END_OF_TEXT],
        key=key,
        doc_id="doc_id",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-document quality metrics and rule ablations, then apply the quality policy."""
    folder = resolve_output_folder(spark, output_dir, "quality_verdicts")
    metrics_df = publish(
        quality.compute_quality_metrics(_read_texts(spark, data_dir)).drop("text"),
        f"{folder}/ledger",
    )
    publish(quality.compute_rule_ablations(metrics_df), f"{folder}/ablations")
    evaluated_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.BASE_POLICY.accepts()
    )
    leading_cols = ["doc_id", *quality.METRIC_COLUMNS[:5], "base_failed", "kept"]
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur in more than 1% of the documents from the same source."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(docs_df, host="source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return JaccardJoin(_read_texts(spark, data_dir), width=4, threshold=0.85).groups()


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the ``labels`` table, excluding the 20% holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(_read_texts(spark, data_dir), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    scored_df = fit_toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % QUERY_MODULUS == 0)
    return VectorIndex.build(embeddings_df).search(queries_df)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def run_report(docs_df: DataFrame) -> DataFrame:
    """Report each document's strongest periodic run, and digests of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return F.format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    return (
        with_repeat_runs(docs_df.select("doc_id", "text"), keep_layout=False)
        .withColumn("strongest", strongest_run())
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            F.expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
            "n_words",
            "n_dropped_words",
        )
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each periodic run to its first period, and list the runs found per document."""
    return (
        with_repeat_runs(_read_texts(spark, data_dir))
        .drop("text")
        .withColumnRenamed("collapsed", "text")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes and report the error per row and per label."""
    codes_df, codebooks = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return attach(codes_df, label_errors_df, ["label"], salt=["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture of 1.5x the corpus word count, cycling weights 3, 1, 2 by source name."""
    docs_df = read_table(spark, data_dir, "documents")
    sources_df = docs_df.select(
        "source", F.isnull("source").alias("is_unnamed")
    ).distinct()
    weight_index = (F.col("pos") % len(SOURCE_WEIGHTS)).cast("int")
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    weights_df = with_position(sources_df, ["is_unnamed", "source"]).select(
        "source", weight
    )
    return plan_mixture(docs_df, weights_df, word_count(), MIXTURE_VOLUME).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )
