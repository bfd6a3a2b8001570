"""Jobs over the standard text tables: each takes the session and the folder of tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontaminate, exact_dedup, html_extract, labelled_pages, language, merkle, mixture, near_dedup, repeats, token_alignment, token_records, toxicity
from ..session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes when passages of 100 bytes that stand earlier are removed."""
    return removal_summary(repeats.remove_repeats(table(spark, tables_dir, "documents"), min_length=100))


def removal_summary(cleaned: DataFrame) -> DataFrame:
    """Per document of remove_repeats: its bytes, removed bytes and passages, and the checksum of what stays."""
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["to"] - r["from"])
    return cleaned.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                          F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return html_extract.extract_text(table(spark, tables_dir, "pages"), html_extract.train(labelled_pages.labelled_pages()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those whose language is given."""
    docs = table(spark, tables_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    dictionaries = language.fit_dictionaries(docs.where(~held_out))
    return language.identify_language(docs, dictionaries).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items, with the items."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their runs of four words."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=85)


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and which one stays."""
    return exact_dedup.copy_groups(table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixture.words_taken(*mixture.mix_sources(table(spark, tables_dir, "documents")))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    return toxicity.fit_chain(toxicity.labelled_sample(docs, labels.select("doc_id", "toxic")), ["toxic"], kinds=2)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probabilities of toxicity and of two kinds of it, and whether it counts as toxic."""
    docs = table(spark, tables_dir, "documents")
    chain = toxicity_chain(docs, table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") > 0.5)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof of inclusion in the corpus manifest, and whether it holds after a change.

    To show that the manifest notices changes, n_chars is raised by one before
    the proof is followed where 7 divides the crc32 of the doc_id.
    """
    docs = table(spark, tables_dir, "documents")
    record = lambda n_chars: merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", record(F.col("n_chars")).alias("digest"), F.when(changed, record(F.col("n_chars") + 1)).alias("changed"))
    folded = merkle.fold_proof(F.coalesce("row.changed", "digest"), F.col("proof"))
    return (merkle.inclusion_proofs(merkle.build_manifest(leaves, group="lang", order="doc_id"))
            .select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read once on the driver and sent along with the tasks; folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_token_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens are in the record files of the corpus, and their checksum as read back."""
    folder = scratch_path(spark, "records")
    tokenizer = vocabulary("word_bpe_49k.json", tokenizer_dir).decode()
    index = token_records.write_token_records(table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return token_records.read_records(index, folder).select("doc_id", "start", "n_tokens", F.crc32("data").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how common its links are in the corpus."""
    a, b = vocabulary("byte_bpe_50k.json", tokenizer_dir).decode(), vocabulary("piece_bpe_32k.model", tokenizer_dir)
    aligned = token_alignment.align_tokens(table(spark, tables_dir, "documents"), a, b)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
