"""Token counts that follow edits: only what an edit can change is encoded again.

A text is cut into pre-tokens, which a byte-level BPE encodes independently. Groups of them are the leaves of a segment
tree with the characters and tokens of every subtree. An edit finds its leaf from the root, cuts pre-tokens anew from
there until it meets an old leaf's border behind the edit, and updates the sums above the leaves it touched. Leaves that
grow too large are split, so an edit costs as much after many others as before.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are cut: contractions, words, numbers, other signs and white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The end of a pre-token depends on no more than these characters behind it.
LOOKAHEAD = 3
LEAF_PRE_TOKENS = 64
REMEMBERED = 200_000
TEXTS_AT_ONCE = 512
TREE = "struct<chars: array<int>, tokens: array<int>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Counter:
    """Cuts texts and counts the tokens of pre-tokens within one task."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.cut = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}
        self.encoded_chars = 0

    def tokens(self, pre_token: str) -> int:
        count = self.known.get(pre_token)
        if count is None:
            count = len(self.encoding.encode_ordinary(pre_token))
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(pre_token) <= 64:
                self.known[pre_token] = count
        return count


def _leaves(chars: list[int], tokens: list[int], size: int) -> list[tuple[int, int]]:
    """The characters and tokens of each `size` pre-tokens."""
    return [(sum(chars[i:i + size]), sum(tokens[i:i + size])) for i in range(0, len(chars), size)]


class CountTree:
    """Sums of characters and tokens. Node i has the children 2i and 2i + 1; the leaves are the last half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: Counter) -> CountTree:
        cut = counter.cut.findall(text)
        tree = cls([0, 0], [0, 0])
        tree.build(_leaves([*map(len, cut)], [*map(counter.tokens, cut)], LEAF_PRE_TOKENS))
        counter.encoded_chars += len(text)
        return tree

    def build(self, leaves: list[tuple[int, int]]) -> None:
        """Makes the tree anew from the characters and tokens of its leaves."""
        self.leaves = size = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars, self.tokens = ([0] * size + [leaf[i] for leaf in leaves] + [0] * (size - len(leaves)) for i in (0, 1))
        for i in range(size - 1, 0, -1):
            self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
            self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at `place`, or the last one with characters, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, stop: int, replacement: str, counter: Counter) -> str:
        """Replaces text[start:stop] and returns the new text."""
        start = min(max(0, start), len(text))
        stop = min(max(start, stop), len(text))
        edited = text[:start] + replacement + text[stop:]
        shift = len(edited) - len(text)
        first, begin = self.leaf_at(max(0, start - LOOKAHEAD - 1))
        leaf, border = first, begin + self.chars[first]
        at, chars, tokens = begin, [], []
        for match in counter.cut.finditer(edited, begin):
            # Ends where an old leaf behind the edit ended too: from there on, all is cut as before.
            while leaf < 2 * self.leaves - 1 and (border < stop or border + shift < at):
                leaf += 1
                border += self.chars[leaf]
            if at > begin and at == border + shift and border >= stop:
                break
            chars.append(len(match[0]))
            tokens.append(counter.tokens(match[0]))
            at = match.end()
        else:
            leaf = 2 * self.leaves - 1
        counter.encoded_chars += at - begin
        # A leaf may grow to twice its size before it is split.
        new = _leaves(chars, tokens, LEAF_PRE_TOKENS if len(chars) > 2 * LEAF_PRE_TOKENS else 2 * LEAF_PRE_TOKENS)
        while leaf < 2 * self.leaves - 1 and not self.chars[leaf + 1] and leaf - first + 1 < len(new):
            leaf += 1
        if leaf - first + 1 < len(new):
            old = list(zip(self.chars, self.tokens))
            self.build([x for x in (*old[self.leaves:first], *new, *old[leaf + 1:]) if x[0]])
            return edited
        for place in range(first, leaf + 1):
            own = new[place - first] if place - first < len(new) else (0, 0)
            if own != (self.chars[place], self.tokens[place]):
                self.put(place, *own)
        return edited


def with_token_tree(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", tree_column: str = "token_tree") -> DataFrame:
    """`docs` with the tree of each text, to be kept with it; the root `tokens[1]` is the count. Null texts have none."""
    @F.pandas_udf(TREE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = Counter(ranks)
        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                trees = [CountTree.of(t, counter) for t in batch[low:low + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn(tree_column, build(F.coalesce(F.col(text_column), F.lit(""))))


def _apply(text: str, chars: Sequence[int], tokens: Sequence[int], edits: Sequence[dict], counter: Counter) -> tuple:
    tree, before = CountTree([int(c) for c in chars], [int(t) for t in tokens]), counter.encoded_chars
    for edit in edits:
        if edit is not None:
            start = int(edit["start"] or 0)
            text = tree.edit(text, start, start if edit["stop"] is None else int(edit["stop"]), edit["replacement"] or "", counter)
    return text, {"chars": tree.chars, "tokens": tree.tokens}, counter.encoded_chars - before


def edited(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", tree_column: str = "token_tree",
           edits_column: str = "edits") -> DataFrame:
    """Applies each row's edits, one after the other, to its text and tree; adds `encoded_chars`, what was encoded again.

    An edit (start, stop, replacement) replaces characters from start up to stop, both cut to the text; a null
    replacement deletes, a null stop inserts. Null edits change nothing. A tree without edits stays as it is.
    """
    @F.pandas_udf(f"text string, tree {TREE}, encoded_chars long")
    def apply(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        counter = Counter(ranks)
        for texts, trees, edits in batches:
            rows = zip(texts, trees["chars"], trees["tokens"], edits)
            while part := list(islice(rows, TEXTS_AT_ONCE)):
                yield pd.DataFrame([_apply(text, chars, tokens, () if own is None else own, counter)
                                    for text, chars, tokens, own in part], columns=["text", "tree", "encoded_chars"])

    new = docs.withColumn("__new", apply(F.coalesce(F.col(text_column), F.lit("")), F.col(tree_column), F.col(edits_column)))
    return new.withColumns({text_column: F.col("__new.text"), tree_column: F.col("__new.tree"),
                            "encoded_chars": F.col("__new.encoded_chars")}).drop("__new")
