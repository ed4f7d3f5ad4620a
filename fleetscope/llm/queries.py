"""Ready-made jobs over stored tables: documents, pages, conversations, labels and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, chats, decontaminate, html_text, jaccard_join, private_data, quality_model, quality_outliers, token_files, url_rules
from fleetscope.session import scratch_path, stage

#: Quality from which a document counts as good.
GOOD = 0.7
#: Hosts and paths to keep out, with the exceptions.
URL_RULES = [
    url_rules.Rule("allow", "org", "/"), url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"), url_rules.Rule("allow", "com", "/fr/"), url_rules.Rule("block", "com", "/de/")]


#: Stands behind every document in the token files.
END_ID = 2
#: Rows that a Python worker gets at once.  Texts can be long, so this bounds its memory.
BATCH_ROWS = 1000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table, in a session that hands it to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return bpe.token_digests(table(spark, base_dir, "documents"), bpe.Tokenizer(spark))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame([(r.verdict, r.host, r.path) for r in URL_RULES], "verdict string, host string, path string")
    return url_rules.judge(table(spark, base_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by a network that is trained on part of the labels."""
    docs = table(spark, base_dir, "documents")
    network = quality_model.train(docs, table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", quality_model.held_out("doc_id").alias("held_out"), quality_model.score("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return table(spark, base_dir, "pages").select("page_id", "url", html_text.extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether they are usual for its language and source."""
    return quality_outliers.judge(table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between them."""
    return decontaminate.leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return jaccard_join.near_duplicates(table(spark, base_dir, "documents"), percent=85, width=4)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data: counts per kind of what stands there plainly, and all spans."""
    found = table(spark, base_dir, "documents").select("doc_id", private_data.private_spans("text").alias("spans"))
    plain = F.filter("spans", lambda s: s["plain"])
    number_of = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[number_of(kind).alias(f"n_{kind}") for kind in private_data.KINDS],
        F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations rendered for training, without earlier states of longer ones."""
    return chats.format_chats(table(spark, base_dir, "conversations"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read these back and tell where each document's ids stand."""
    path = scratch_path(spark, "token-files")
    token_files.write(table(spark, base_dir, "documents"), path, END_ID)
    found = token_files.read(spark, path).select(
        "doc_id", "file", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return token_files.with_start(stage(found)).select("doc_id", "start", "n_tokens", "ids_crc32")
