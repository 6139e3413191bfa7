"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role,
text) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from sapor.llm import alignment, bpe, embeddings, language, mixing, quality, simhash, token_files, toxicity, warc
from sapor.session import new_work_dir, work_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    work_root(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources meet their target weights."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether the certified rules keep it."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, and whether it was held out of the training."""
    found = language.identify_languages(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, with digests of its token ids and of the text decoded from them."""
    return bpe.round_trip(_table(spark, tables_dir, "documents"), bpe.read_vocabulary())


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, token count and checksum, read from compressed files of token ids."""
    docs = _table(spark, tables_dir, "documents")
    return token_files.file_round_trip(docs, bpe.read_vocabulary(), new_work_dir(spark, "token-ids"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the WARC record of each page says, read through the archives' index."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates and the group that links join it to."""
    return embeddings.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return alignment.alignment_report(_table(spark, tables_dir, "documents"), alignment.read_tokenizers(), new_work_dir(spark, "alignment"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic, and whether it was held out of the training."""
    return toxicity.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
