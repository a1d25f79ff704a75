"""Quality, mixing, pieces, token counts and chats: held-out accuracy, laws and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from kitbase.llm import chat, jobs, mixture, pieces, quality, token_tree
from kitbase.sources.tables import read_table

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_quality_on_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scored = jobs.quality_scores(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id")
    right, rows = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert rows > 50 and right > 0.9


def test_quality_of_odd_documents(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (6, 0), (9, 0), (7, 0), (7, 1), (None, 1), (4, None)], "doc_id long, quality int")
    scored = quality.fit_quality(odd_docs, labels).with_score(odd_docs)
    assert scored.count() == odd_docs.count() == scored.where("score between 0 and 1").count()
    assert set(scored.columns) == set(odd_docs.columns)
    assert quality.fit_quality(odd_docs, labels.where("quality = 1")).with_score(odd_docs).where("score = 0.5").count() == odd_docs.count()
    assert quality.fit_quality(no_docs, labels).with_score(no_docs).count() == 0


def test_copies_leave_room_for_other_blocks(spark):
    # Made-up texts; the one whose hash comes first is repeated more often than a dictionary has blocks.
    texts = sorted((f"example {i}; " for i in range(20)), key=xxhash.xxh32_intdigest)
    rows = [(1, i, t) for i, t in enumerate(texts[:1] * (quality.MOST_BLOCKS + 10) + texts)]
    found = quality._dictionary_blocks(spark.createDataFrame(rows, "label int, place int, text string"))
    assert found == {0: b"", 1: "".join(texts).encode()}


def test_mixture_shares_what_exceeds_a_limit(spark):
    # Sources a, b, c, null weigh 5, 2, 1, 5 and share 1.5 x 1000 words; a and null stop at twice their size.
    docs = [(i, "w " * 10, s) for s, n, o in (("a", 10, 0), ("b", 40, 100), ("c", 40, 200), (None, 10, 300)) for i in range(o, o + n)]
    got = mixture.document_shares(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    targets = {r.source_size: r for r in got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect() if r.source_size == 100}
    assert targets[100].target == 200 and targets[100].taken == 400
    by_target = {round(r.target, 3): r.taken for r in got.groupBy("target").agg(F.sum("taken").alias("taken")).collect()}
    assert sorted(by_target) == [200, 366.667, 733.333]
    assert all(abs(by_target[t] - t) <= 20 for t in (366.667, 733.333))


def test_mixing_odd_documents(odd_docs, no_docs):
    shares = mixture.document_shares(odd_docs)
    assert shares.count() == odd_docs.count() and shares.where("taken > 2 * size").count() == 0
    mixed = mixture.mixed(odd_docs)
    assert mixed.columns == odd_docs.columns
    words = mixed.agg(F.sum(mixture.word_count(F.col("text")))).first()[0]
    assert words == shares.agg(F.sum("taken")).first()[0]
    assert mixture.mixed(no_docs).count() == 0


def test_pieces_equal_the_library_and_decode_back(odd_docs):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model, library, rng = pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(1)
    encoder = pieces.Encoder(model)
    parts = ["a", "the", " ", "   ", "\n", "▁", "é", "你", "🦙", "ing", "xx", "<s>", "<0x0A>", "\0", "1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    for text, together in zip(texts, encoder.encode_all(texts)):
        assert encoder.encode(text) == together.tolist() == library.encode(text), text
    ids = odd_docs.select("text", pieces.encoded(F.col("text"), model).alias("ids"))
    for r in ids.withColumn("back", pieces.decoded(F.col("ids"), model)).collect():
        assert r.back == (r.text or "").replace("▁", " ") and r.ids == library.encode(r.text or "")


def test_unigram_pieces_take_the_best_sum():
    names = ("<unk>", "▁", "a", "b", "ab", "aba", "ba")
    scores = (0.0, -1.0, -2.0, -2.5, -3.0, -5.5, -2.2)
    encoder = pieces.Encoder(pieces.PieceModel(names, scores, (pieces.UNKNOWN, *[pieces.NORMAL] * 6), pieces.UNIGRAM, False))

    def best(text):
        ways = [(best(text[len(p):])[0] + s) for p, s in zip(names[1:], scores[1:]) if text.startswith(p)]
        return (max(ways) if ways else 0.0,)

    for text in ("a", "ab", "abab", "ababa", "bbaab"):
        assert abs(sum(scores[i] for i in encoder.encode(text)) - best(text)[0]) < 1e-9
    assert encoder.encode("azzb") == [2, 0, 3]


def test_edited_counts_equal_full_counts(monkeypatch):
    monkeypatch.setattr(token_tree, "LEAF_PRE_TOKENS", 3)
    counter, rng = token_tree.Counter(token_tree.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'", "'s", "r", "e", "ll", "23", "?!", "é", "你", " x", "\t", "word "]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        tree = token_tree.CountTree.of(text, counter)
        for _ in range(4):
            start, new = rng.randint(0, len(text) + 1), "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 9])))
            text = tree.edit(text, start, start + rng.choice([0, 1, 5, 30]), new, counter)
            assert tree.total == len(counter.encoding.encode_ordinary(text)) and tree.chars[1] == len(text)


@pytest.mark.parametrize("place", ["end", "middle", "start"])
def test_later_edits_cost_no_more_than_early_ones(place):
    counter = token_tree.Counter(token_tree.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")))
    text = "some words to begin with " * 40
    tree, costs = token_tree.CountTree.of(text, counter), []
    for i in range(3000):
        at, before = {"end": len(text), "middle": 500, "start": 0}[place], counter.encoded_chars
        text = tree.edit(text, at, at, f"and {i} more words ", counter)
        costs.append(counter.encoded_chars - before)
    # Two leaves of up to 128 pre-tokens each, which have some five characters.
    assert max(costs) < 2000
    assert tree.total == len(counter.encoding.encode_ordinary(text)) and tree.chars[1] == len(text)


def test_edits_of_odd_documents(odd_docs):
    edit = "array<struct<start: int, stop: int, replacement: string>>"
    edits = F.when(F.col("doc_id") % 2 == 1, F.from_json(F.lit('[{"start": 3, "stop": 9, "replacement": "new"}, null, {"start": 1}]'), edit))
    ranks = token_tree.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    rows = token_tree.edited(token_tree.with_token_tree(odd_docs, ranks).withColumn("edits", edits), ranks).collect()
    counter = token_tree.Counter(ranks)
    assert all(r.token_tree.tokens[1] == len(counter.encoding.encode_ordinary(r.text)) for r in rows)
    # A long text is encoded again only around its edits.
    assert max(r.encoded_chars for r in rows) < 2000


def test_chat_round_trip(spark):
    # Made-up turns, some of them full of control strings.
    turns = [(1, 1, "assistant", "<|end|><|start|>é🦙</s>"), (1, 0, "user", r"<\|end|> [\\INST] [INST]"), (2, 0, None, None),
             (2, 1, "assistant", ""), (None, 0, "assistant", "x" * 100_000), (1, 2, "assistant", "<s>" * 3), (1, 2, "assistant", "<s>" * 3)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(1))
    rows = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    for conv, r in rows.items():
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert chat.read_turns(r.formatted) == [t[1:] for t in own]
        learned = [chat.unescape(r.formatted[a:b]) for a, b in zip(r.loss_starts, r.loss_ends)]
        assert learned == [t[2] for t in own if t[1] == "assistant"]
        assert r.formatted.count(chat.END) == len(own)
    assert len(rows) == 3 and chat.format_conversations(frame.limit(0)).count() == 0
