"""The corpus jobs: each reads its tables from a folder and returns one operator's results."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitbase.llm import chat, exact, merkle, mixture, neighbours, passages, personal, pieces, quality, runs, simhash, token_tree, warc
from kitbase.llm.work import id_of
from kitbase.plans.workspace import new_work_dir, only_result
from kitbase.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near-duplicates."""
    groups = only_result(spark, "near_duplicates", lambda: simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents")))
    return groups.select(id_of("row").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact.mark_copies(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the document sources by weight takes of every document, in words."""
    return mixture.document_shares(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def _held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.fit_quality(documents, labels.where(~_held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out of training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(documents, read_table(spark, tables_dir, "labels"))
    return model.with_score(documents).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words lie in passages of 13 words that an earlier document has, and what is left."""
    left = passages.without_repeated_passages(read_table(spark, tables_dir, "documents"), digest_only=True)
    return left.withColumnsRenamed({"id": "doc_id", "kept": "kept_sha256"})


def piece_ids(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives its text back."""
    model = pieces.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = F.coalesce("text", F.lit(""))
    coded = read_table(spark, tables_dir, "documents").select("doc_id", "text", pieces.encoded(text, model).alias("piece_ids"))
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                        (pieces.decoded(F.col("piece_ids"), model) == text).alias("restored"))


def _page_of(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"{warc.PAGE_ID}(-?[0-9]+)", 1).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists what reading these gives back for every page."""
    path = f"{new_work_dir(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path).where("problem is null")
    # A response is judged by the payload that was read; a revisit has only the digest of the full one.
    return records.select(
        _page_of(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        _page_of(F.col("refers_to")).alias("refers_to"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and lists digests of the turns and of the learned text, both read back from the result."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read_back(formatted: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(formatted, starts, ends):
            turns = chat.read_turns(text)
            learned = "".join(chat.unescape(text[i:j]) for i, j in zip(a, b))
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    formatted = chat.format_conversations(conversations)
    return formatted.select("conv_id", read_back("formatted", "loss_starts", "loss_ends").alias("r"),
                            F.length("formatted").cast("long").alias("formatted_chars")).select("conv_id", "r.*", "formatted_chars")


def edited_token_counts(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The tokens of every document before and after its `edits`, and how many characters these made it encode again."""
    ranks = token_tree.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    total = F.get("token_tree.tokens", F.lit(1)).cast("long")
    counted = token_tree.with_token_tree(documents.select("doc_id", "text", "edits"), ranks).withColumn("n_tokens", total)
    return token_tree.edited(counted, ranks).select("doc_id", "n_tokens", total.alias("n_tokens_edited"), "encoded_chars",
                                                    F.length("text").cast("long").alias("n_chars_edited"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: how much patterns find of each kind, and the places of that and all more."""
    documents = read_table(spark, tables_dir, "documents")
    model = personal.fit_personal_data(documents)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.array(*map(F.lit, personal.KINDS))
    by_place = lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])).cast("int")
    count = lambda kind: F.size(F.filter("found.kind", lambda k: k == kind)).cast("long")
    found = documents.select("doc_id", model.spans(F.col("text")).alias("spans")).select("doc_id", "spans.*")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal.KINDS],
        F.sha2(listed(F.col("found")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("found", "added"), by_place)).alias("spans"))


def repetitions(documents: DataFrame) -> DataFrame:
    """For every document, digests of all stretches that repeat their words and of what is left without the repeats, and
    the stretch with the most repeats."""
    rows = runs.without_repetitions(documents, digest_only=True).withColumn("best", runs.strongest_run(F.col("runs")))
    line = lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])
    return rows.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.try_divide(1000 * F.col("best.length"), F.col("best.period"))).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.col("collapsed").alias("collapsed_sha256"))


def checked_manifest(documents: DataFrame) -> DataFrame:
    """Every document's place in the Merkle manifest, and whether the length received with it, `received_n_chars`, fits.

    The manifest covers id, source, language, length and text. A document that was changed on its way gives another root.
    """
    def leaf(n_chars: str) -> Column:
        return merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", n_chars, "text")))

    received = F.when(F.col("received_n_chars").eqNullSafe(F.col("n_chars")), F.lit(None)).otherwise(leaf("received_n_chars"))
    rows = only_result(documents.sparkSession, "manifest", lambda: merkle.manifest(
        documents, leaf("n_chars"), carried={"changed_leaf": received}))
    folded = merkle.folded_root(F.coalesce("changed_leaf", "leaf"), F.col("proof"))
    return rows.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                       folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    found = neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


# The stages of a corpus pipeline: each takes and returns documents.


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality classifier doesn't reject."""
    scored = quality_model(documents, labels).with_score(documents, score_column="__score")
    return scored.where("__score >= 0.5").drop("__score")


def as_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """`documents` with their SentencePiece ids instead of the text."""
    model = pieces.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return documents.withColumn("piece_ids", pieces.encoded(F.col("text"), model)).drop("text")
